SELECT mode, if(mode = 'streaming', NULL, records) AS landed_rows, if(mode = 'streaming', NULL, ids) AS landed_ids,
       if(mode = 'batch', NULL, records) AS published_messages, if(mode = 'batch', NULL, ids) AS published_ids
FROM (
    SELECT unnest(['batch', 'streaming', 'both']) AS mode, count(*) AS records, count(DISTINCT article_id) AS ids
    FROM raw_articles
)
