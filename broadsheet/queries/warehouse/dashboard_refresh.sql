WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gold_table ORDER BY item_count DESC, entity) AS position
    FROM {{current_gold}}
), days AS (
    FROM ranked
    WHERE gold_table = 'articles_per_day' AND length(entity) = 10 AND {{iso_reading(entity)}} IS NOT NULL
    ORDER BY entity DESC LIMIT 30
)
SELECT 'sources' AS panel, entity, item_count, position, true AS in_chart
FROM ranked WHERE gold_table = 'articles_per_source' AND position <= 20
UNION ALL SELECT 'keywords', entity, item_count, position, true
FROM ranked WHERE gold_table = 'top_keywords' AND position <= 20
UNION ALL SELECT 'categories', entity, item_count, position, position <= 8
FROM ranked WHERE gold_table = 'articles_per_category'
UNION ALL SELECT 'timeline', entity, item_count, row_number() OVER (ORDER BY entity), true FROM days
