SELECT article_id, count(*) AS copies, count(DISTINCT batch_at) AS batches,
       min(batch_at) AS first_batch_at, max(batch_at) AS last_batch_at,
       count(DISTINCT [title, content]) AS versions, last(title ORDER BY ingest_seq) AS latest_title
FROM {{with_verdict(raw_articles)}}
WHERE article_id IS NOT NULL
GROUP BY article_id
HAVING copies > 1
