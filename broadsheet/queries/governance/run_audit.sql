WITH steps AS (
    SELECT run_id, list(layer) AS layers, last(record_count ORDER BY step) FILTER (layer = 'warehouse') AS loaded_count
    FROM {{run_lineage}} GROUP BY run_id
), reports AS (
    SELECT run_id, count(*) AS entries, min(score) AS lowest_score FROM quality_log GROUP BY run_id
)
SELECT run_id,
       list_filter(['scraping', 'ingestion', 'bronze', 'silver', 'transformation', 'gold', 'warehouse'],
                   lambda layer: NOT list_contains(coalesce(layers, []), layer)) AS missing_layers,
       articles_out, loaded_count, coalesce(articles_out = loaded_count, false) AS counts_agree,
       coalesce(entries, 0) AS quality_entries, lowest_score
FROM {{run_status}} LEFT JOIN steps USING (run_id) LEFT JOIN reports USING (run_id)
WHERE status = 'success' AND notes IS DISTINCT FROM 'scrape-only mode'
