SELECT day, count(*) AS article_count, row_number() OVER (ORDER BY day DESC) AS position
FROM (SELECT coalesce(published_at, scraped_at)[:10] AS day FROM {{silver}})
WHERE day <> ''
GROUP BY day
