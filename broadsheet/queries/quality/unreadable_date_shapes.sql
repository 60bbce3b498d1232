SELECT published_at.regexp_replace('[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g').trim(' ')
           .regexp_replace('[\p{L}\p{M}]+', 'a', 'g').regexp_replace('\p{N}+', '9', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT coalesce(source, 'unknown')) AS source_count,
       arg_min(published_at, ingest_seq) AS first_example, max(batch_at) AS last_batch_at
FROM raw_articles JOIN {{publication_date_parts}} USING (ingest_seq)
WHERE published_at <> '' AND published_ts IS NULL
GROUP BY shape
