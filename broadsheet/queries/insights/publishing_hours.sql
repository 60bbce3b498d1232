SELECT coalesce(country, 'unknown') AS country, pub_weekday, pub_hour, count(*) AS article_count,
       count(*) FILTER (is_long_form) AS long_form_count, avg(word_count) AS avg_word_count
FROM {{silver}} JOIN {{publication_date_parts}} USING (ingest_seq)
WHERE pub_hour IS NOT NULL
GROUP BY ALL
