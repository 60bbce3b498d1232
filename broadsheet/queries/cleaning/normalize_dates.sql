SELECT ingest_seq, coalesce(parsed_date, nullif(published_at, '')) AS published_at,
       parsed_date IS NOT NULL AS is_parsed
FROM {{with_parsed_date(raw_articles)}}
