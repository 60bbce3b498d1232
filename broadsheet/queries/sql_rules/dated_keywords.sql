-- The leading keywords of the silver articles that have a calendar day.
WITH articles AS (SELECT *, {{calendar_day}} AS day FROM {{silver}})
SELECT day, language, keyword
FROM {{ranked_keywords(articles)}} JOIN articles USING (ingest_seq)
WHERE keyword_rank <= 20 AND day IS NOT NULL
