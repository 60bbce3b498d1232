WITH seeds AS (
    SELECT output_ref AS ref FROM lineage_events
    WHERE output_ref IS NOT NULL AND run_id IN (
        SELECT run_id FROM {{run_status}} WHERE status = 'failed' UNION SELECT run_id FROM quality_log WHERE score < 70)
)
SELECT ref AS dataset_ref, seed AS seed_ref, hops FROM {{nearest_seeds(seeds)}}
