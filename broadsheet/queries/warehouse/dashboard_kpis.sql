SELECT * FROM (
    SELECT coalesce(sum(item_count) FILTER (panel = 'sources'), 0)::BIGINT AS total_articles,
           count(*) FILTER (panel = 'sources') AS total_sources,
           count(*) FILTER (panel = 'categories') AS total_categories
    FROM {{dashboard_refresh}}
) POSITIONAL JOIN (
    SELECT coalesce(sum(item_count), 0)::BIGINT AS all_articles, count(*) AS all_sources,
           (SELECT max(computed_at) FROM gold_snapshots) AS last_computed_at
    FROM {{current_gold}} WHERE gold_table = 'articles_per_source'
)
