SELECT year(utc) AS year, month(utc) AS month, day(utc) AS day, hour(utc) AS hour, count(*) AS row_count,
       count(DISTINCT article_id) AS distinct_ids, count(*) - count(content) AS null_contents,
       coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM (SELECT *, timezone('UTC', batch_at) AS utc FROM raw_articles)
GROUP BY ALL
