WITH maps AS (
    SELECT timezone('UTC', checked_at)::DATE AS day, dimension,
           json_extract(try_cast(report_json AS JSON), '$.summary.' || dimension || '_failures') AS counts
    FROM (SELECT *, unnest(['completeness', 'validity']) AS dimension FROM quality_log)
    WHERE checked_at IS NOT NULL
)
SELECT day, dimension, entry.key AS check_name, sum(entry.value::BIGINT)::BIGINT AS failures, count(*) AS reports
FROM (
    SELECT *, unnest(map_entries(try_cast(counts AS MAP(VARCHAR, JSON)))) AS entry
    FROM maps WHERE json_type(counts) = 'OBJECT'
)
WHERE json_type(entry.value) IN ('BIGINT', 'UBIGINT')
GROUP BY ALL
