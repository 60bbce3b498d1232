-- The facts that silver articles give, with dimension names.
SELECT article_id, title, author, url, content_length, word_count, reading_time_min AS reading_time,
       is_long_form, {{iso_reading(a.published_at)}} AS published_at, {{iso_reading(a.scraped_at)}} AS scraped_at,
       strftime({{iso_reading(a.published_at[:10])}}, '%Y%m%d')::INT AS date_id,
       coalesce(source, 'unknown') AS source_name, category AS category_name,
       if(language IN ('fr', 'en', 'ar', 'es', 'de'), language, 'unknown') AS language_code
FROM $input AS a
WHERE article_id IS NOT NULL
