SELECT *, false AS is_new FROM stored_categories
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM stored_categories) + row_number() OVER (ORDER BY min(ingest_seq)),
       category, TIMESTAMPTZ '2026-01-19 00:00:00+00', true
FROM {{silver}} ANTI JOIN stored_categories ON category = category_name
GROUP BY category
