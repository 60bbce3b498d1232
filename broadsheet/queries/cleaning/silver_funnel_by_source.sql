SELECT coalesce(source, 'unknown') AS source, count(*) AS raw_count, count(*) FILTER (reason IS NULL) AS kept,
       count(*) FILTER (reason = 'no_title') AS no_title,
       count(*) FILTER (reason = 'content_too_short') AS content_too_short,
       count(*) FILTER (reason = 'duplicate') AS duplicates, 100 * kept / raw_count AS kept_pct
FROM raw_articles LEFT JOIN {{silver_rejects}} USING (ingest_seq)
GROUP BY 1
