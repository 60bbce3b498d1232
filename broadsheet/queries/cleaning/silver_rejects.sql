SELECT ingest_seq, article_id, url, coalesce(raw.reason, 'duplicate') AS reason,
       min(ingest_seq) FILTER (raw.reason IS NULL) OVER (PARTITION BY article_id) AS kept_seq
FROM {{with_verdict(raw_articles)}} AS raw
QUALIFY ingest_seq IS DISTINCT FROM kept_seq
