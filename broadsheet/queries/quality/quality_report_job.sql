WITH articles AS (SELECT *, TIMESTAMP '2026-01-19' AS now FROM {{silver}}), found AS {{anomalies(articles)}}
SELECT scores.*, score < 70 AS below_threshold, listing.*, anomaly_count - len(preview) AS more_anomalies
FROM {{quality_scores(found)}} AS scores POSITIONAL JOIN (
    SELECT count(*) AS anomaly_count, coalesce(
        list(printf('[%s] %s: %s | %s', dimension, check_name, message, title) ORDER BY ingest_seq, listed)[:20], []
    ) AS preview
    FROM found
) AS listing
