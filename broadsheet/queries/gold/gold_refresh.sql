SELECT 'articles_per_source' AS gold_table, source AS entity, article_count AS item_count, position
FROM {{articles_per_source}}
UNION ALL SELECT 'articles_per_day', * FROM {{articles_per_day}}
UNION ALL SELECT 'articles_per_category', * FROM {{articles_per_category}}
UNION ALL SELECT 'articles_per_country', * FROM {{articles_per_country}}
UNION ALL SELECT 'language_distribution', * EXCLUDE (percentage) FROM {{language_distribution}}
UNION ALL SELECT 'top_keywords', * FROM {{top_keywords}}
UNION ALL SELECT 'news_trends', category, article_count, position FROM {{news_trends}}
