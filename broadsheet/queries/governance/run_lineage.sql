SELECT run_id, row_number() OVER run AS step, event_id, logged_at, layer, operation, input_ref, output_ref,
       record_count, record_count::BIGINT - lag(record_count) OVER run AS count_change
FROM lineage_events
WHERE run_id IS NOT NULL
WINDOW run AS (PARTITION BY run_id ORDER BY logged_at NULLS FIRST, event_id)
