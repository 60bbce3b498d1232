WITH active AS (
    SELECT DISTINCT coalesce(source, 'unknown') AS source, date_trunc('hour', timezone('UTC', batch_at)) AS hour
    FROM raw_articles
)
SELECT seen.source, seen.hour AS last_seen_at, later.hour AS resumed_at,
       coalesce(date_diff('hour', seen.hour, later.hour) - 1,
                date_diff('hour', seen.hour, max(seen.hour) OVER ())) AS silent_hours
FROM active AS seen ASOF LEFT JOIN active AS later ON later.source = seen.source AND later.hour > seen.hour
QUALIFY silent_hours >= 24
