WITH arrived AS (SELECT *, timezone('UTC', sent_at) AS now FROM {{stream_consume}})
SELECT date_trunc('hour', now) AS hour_start, count(*) AS messages, count(*) FILTER (NOT is_valid) AS undecodable,
       count(*) FILTER (is_valid AND len(failures) = 0) AS passed, 100 * passed / messages AS score,
       10 * passed < 7 * messages AS below_threshold
FROM {{with_checks(arrived)}}
GROUP BY 1
