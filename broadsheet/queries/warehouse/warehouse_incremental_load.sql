SELECT *, true AS is_new FROM {{warehouse_first_load}} ANTI JOIN stored_facts USING (article_id)
UNION ALL
SELECT article_id, title, author, url, content_length, word_count, reading_time, is_long_form,
       timezone('UTC', published_at), timezone('UTC', scraped_at), date_id, source_name, category_name,
       CASE WHEN language_id > 0 THEN ['fr', 'en', 'ar', 'es', 'de', 'unknown'][language_id] END, false
FROM stored_facts LEFT JOIN stored_sources USING (source_id) LEFT JOIN stored_categories USING (category_id)
