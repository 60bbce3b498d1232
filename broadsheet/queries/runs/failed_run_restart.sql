WITH counts AS (
    SELECT (SELECT count(*) FROM raw_articles) AS raw, count(*) AS kept, count(article_id) AS facts, (
        SELECT count(*) FROM {{gold_refresh}} WHERE gold_table NOT IN ('articles_per_country', 'language_distribution')
    ) AS snapshots
    FROM {{silver}}
)
SELECT unnest([1, 2, 3]) AS attempt, unnest(['failed', 'failed', 'success']) AS status,
       raw AS bronze_rows, kept AS silver_rows, unnest([0, facts, facts]) AS fact_rows,
       unnest([0, 0, snapshots]) AS snapshot_rows, unnest([0, 0, 1]) AS quality_entries
FROM counts
