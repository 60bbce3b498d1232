SELECT gold_table, entity, count(*) AS article_count
FROM (UNPIVOT (
    SELECT coalesce(source, 'unknown') AS articles_per_source,
           nullif(coalesce(published_at, scraped_at)[:10], '') AS articles_per_day,
           category AS articles_per_category, coalesce(country, 'unknown') AS articles_per_country,
           language AS language_distribution
    FROM {{streamed_silver}}
) ON COLUMNS(*) INTO NAME gold_table VALUE entity)
GROUP BY ALL
