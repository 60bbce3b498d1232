WITH articles AS (SELECT *, TIMESTAMP '2026-01-19' AS now FROM raw_articles)
SELECT * EXCLUDE (listed) FROM {{anomalies(articles)}}
