SELECT replace(coalesce(nullif(source, ''), 'unknown'), ' ', '_') AS source_folder,
       year(utc) AS year, month(utc) AS month, day(utc) AS day, count(*) AS row_count,
       count(DISTINCT source) AS source_spellings, coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM (SELECT *, timezone('UTC', batch_at) AS utc FROM raw_articles)
GROUP BY ALL
