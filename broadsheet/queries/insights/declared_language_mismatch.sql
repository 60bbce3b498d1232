SELECT *, declared = detected AS agrees,
       100 * article_count / sum(article_count) OVER (PARTITION BY source) AS source_pct
FROM (
    SELECT coalesce(source, 'unknown') AS source, declared, language AS detected, count(*) AS article_count
    FROM {{silver}} GROUP BY ALL
)
