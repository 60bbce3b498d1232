WITH offered AS (
    SELECT gold_table, entity, TIMESTAMPTZ '2026-01-19 00:00:00+00' AS computed_at, item_count,
           to_json(sample_titles)::VARCHAR, to_json(sources)::VARCHAR
    FROM {{gold_refresh}} LEFT JOIN {{news_trends}} ON gold_table = 'news_trends' AND entity = category
    WHERE gold_table NOT IN ('articles_per_country', 'language_distribution')
)
SELECT * FROM gold_snapshots
UNION ALL
SELECT * FROM offered ANTI JOIN gold_snapshots USING (gold_table, entity, computed_at)
