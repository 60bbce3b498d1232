SELECT timezone('UTC', start_time)::DATE AS day, coalesce(dag_id, 'unknown') AS dag_id, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'running') AS still_running,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (status = 'success') AS avg_seconds,
       coalesce(sum(articles_in) FILTER (status = 'success'), 0)::BIGINT AS articles_in,
       coalesce(sum(articles_out) FILTER (status = 'success'), 0)::BIGINT AS articles_out
FROM {{run_status}}
GROUP BY 1, 2
