WITH articles AS {{partitioned_enrich_job}}
SELECT 'articles_per_source' AS table_name, source AS entity, count(*) AS article_count,
       avg(word_count) AS avg_word_count, NULL AS source_count, NULL AS percentage
FROM articles GROUP BY source
UNION ALL
SELECT 'articles_per_day', strftime(published_at_ts, '%Y-%m-%d'), count(*), NULL, NULL, NULL
FROM articles WHERE published_at_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'articles_per_category', category, count(*), NULL, count(DISTINCT source), NULL
FROM articles GROUP BY category
UNION ALL
SELECT 'articles_per_language', language, count(*), NULL, NULL,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100
FROM articles GROUP BY language
