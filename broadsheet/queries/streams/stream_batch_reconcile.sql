WITH batched AS (
    SELECT article_id, count(*) AS copies, min(batch_at) AS first_batch_at FROM raw_articles GROUP BY article_id
), streamed AS (
    SELECT article_id, count(*) AS copies, min(sent_at) AS first_sent_at FROM {{stream_consume}} GROUP BY article_id
)
SELECT article_id, coalesce(batched.copies, 0) AS batch_copies, coalesce(streamed.copies, 0) AS stream_copies,
       CASE WHEN batch_copies = 0 THEN 'stream_only'
            WHEN stream_copies = 0 THEN 'batch_only' ELSE 'both' END AS presence,
       first_batch_at, first_sent_at
FROM batched FULL JOIN streamed USING (article_id)
WHERE article_id IS NOT NULL
