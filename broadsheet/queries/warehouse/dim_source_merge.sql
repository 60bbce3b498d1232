SELECT *, false AS is_new FROM stored_sources
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM stored_sources) + row_number() OVER (ORDER BY min(ingest_seq)),
       source_name, NULL, NULL, TIMESTAMPTZ '2026-01-19 00:00:00+00', true
FROM (SELECT coalesce(source, 'unknown') AS source_name, ingest_seq FROM {{silver}})
ANTI JOIN stored_sources USING (source_name)
GROUP BY source_name
