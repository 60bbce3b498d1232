SELECT coalesce(year(day), 0) AS year, coalesce(quarter(day), 0) AS quarter,
       coalesce(source_name, 'unknown') AS source_name, coalesce(category_name, 'Non classé') AS category_name,
       count(*) AS article_count, count(*) FILTER (is_long_form) AS long_form_count,
       coalesce(sum(word_count), 0)::BIGINT AS total_words, avg(reading_time) AS avg_reading_time
FROM (SELECT *, {{iso_reading(date_id::VARCHAR)}} AS day FROM stored_facts)
LEFT JOIN stored_sources USING (source_id) LEFT JOIN stored_categories USING (category_id)
GROUP BY ALL
