WITH events AS (
    SELECT run_id, status,
           count(*) FILTER (status = 'running') OVER (PARTITION BY run_id ORDER BY event_at, event_seq) AS starts_so_far
    FROM run_events
), counts AS (
    SELECT run_id, count(*) AS all_events, count(*) FILTER (
        status = 'running' AND starts_so_far = 1 OR status IN ('success', 'failed') AND starts_so_far > 0) AS applied
    FROM events
    GROUP BY run_id
)
SELECT run_id, applied > 0 AS is_registered, runs.* EXCLUDE (run_id), applied AS applied_events,
       all_events - applied AS unapplied_events
FROM counts LEFT JOIN {{run_status}} AS runs USING (run_id)
