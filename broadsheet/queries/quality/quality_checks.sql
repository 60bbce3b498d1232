WITH articles AS (SELECT *, TIMESTAMP '2026-01-19' AS now FROM raw_articles)
SELECT ingest_seq, checks.* FROM {{with_checks(articles)}}
