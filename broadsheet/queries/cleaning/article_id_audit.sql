SELECT ingest_seq, article_id, url, md5(nullif(url, '')) AS expected_id,
       CASE WHEN expected_id IS NULL THEN 'no_url' WHEN coalesce(article_id, '') = '' THEN 'no_id'
            WHEN article_id <> expected_id THEN 'mismatch' END AS finding
FROM raw_articles
WHERE finding IS NOT NULL
