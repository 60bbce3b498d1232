WITH articles AS (
    SELECT *, count(*) OVER (PARTITION BY coalesce(source, 'unknown'), category) AS category_size FROM {{silver}}
)
SELECT coalesce(source, 'unknown') AS source, count(*) AS article_count, count(DISTINCT author) AS author_count,
       count(*) FILTER (is_long_form) AS long_form_count, avg(word_count) AS avg_word_count,
       first(category ORDER BY category_size DESC, category) AS main_category,
       median(epoch({{iso_reading(scraped_at)}}) - epoch({{iso_reading(published_at)}})) AS median_delay_seconds
FROM articles
GROUP BY 1
