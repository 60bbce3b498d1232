WITH counts AS (
    SELECT (SELECT count(*) FROM raw_articles) AS raw, count(*) AS kept, count(article_id) AS facts,
           (SELECT count(*) FROM {{gold_refresh}}) AS gold, (SELECT score FROM {{quality_report_job}}) AS score
    FROM {{silver}}
)
SELECT unnest(range(1, 8)) AS position,
       unnest(['scraping', 'ingestion', 'bronze', 'silver', 'transformation', 'gold', 'warehouse']) AS layer,
       unnest(['web_scrape', 'batch_store', 'store_raw', 'clean_transform', 'enrich', 'aggregate', 'load'])
           AS operation,
       unnest([raw, raw, raw, kept, kept, kept, kept]) AS record_count,
       unnest([NULL, raw, raw, kept, kept, gold, facts]) AS stored_rows,
       'success' AS status, raw AS articles_in, kept AS articles_out, score AS quality_score
FROM counts
