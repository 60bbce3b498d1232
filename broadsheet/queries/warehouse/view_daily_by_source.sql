SELECT {{iso_reading(date_id::VARCHAR)}}::DATE AS full_date, source_name, count(*) AS article_count,
       avg(word_count) AS avg_words
FROM stored_facts JOIN stored_sources USING (source_id)
WHERE full_date IS NOT NULL
GROUP BY ALL
