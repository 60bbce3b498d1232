WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_seq) AS place FROM run_events
), starts AS (
    SELECT DISTINCT ON (run_id) * FROM events WHERE status = 'running' ORDER BY place
), endings AS (
    SELECT events.* FROM events JOIN starts USING (run_id)
    WHERE events.place > starts.place AND events.status IN ('success', 'failed')
)
SELECT run_id, starts.dag_id, starts.event_at AS start_time, ending.event_at AS end_time,
       coalesce(ending.status, 'running') AS status, success.articles_in, success.articles_out,
       if(ending.status = 'failed', ending.notes[:500], ending.notes) AS notes
FROM starts
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM endings ORDER BY place DESC) AS ending USING (run_id)
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM endings WHERE status = 'success' ORDER BY place DESC) AS success
    USING (run_id)
