WITH articles AS (SELECT *, TIMESTAMP '2026-01-19' AS now FROM {{silver}}), days AS (
    SELECT coalesce(source, 'unknown') AS source, timezone('UTC', batch_at)::DATE AS batch_day, count(*) AS total,
           count(*) FILTER (len(failures) = 0) AS passed, flatten(list([f.key FOR f IN failures])) AS failed,
           any_value(json_keys(checks::JSON)) AS names
    FROM {{with_checks(articles)}}
    GROUP BY 1, 2
)
SELECT source, batch_day, total, passed, 100 * passed / total AS score, 10 * passed < 7 * total AS below_threshold,
       CASE WHEN passed < total THEN names[list_position(counts, list_max(counts))] END AS worst_check
FROM (SELECT *, [len(list_filter(failed, lambda f: f = name)) FOR name IN names] AS counts FROM days)
