-- The anomalies of rows that have a column now; listed is a check's place among its row's failures.
WITH copies AS (
    SELECT *, coalesce(article_id, url, '') AS identity,
           if(row_number() OVER (PARTITION BY identity ORDER BY ingest_seq) = 1,
              failures, [struct_pack(key := 'duplicate', value := 'DUPLICATE_ARTICLE_ID')]) AS found
    FROM {{with_checks($input)}}
)
SELECT ingest_seq, anomaly.key AS check_name, identity AS article_id, coalesce(title[:60], '') AS title,
       CASE WHEN check_name = 'duplicate' THEN 'coherence'
            WHEN check_name IN ('date_not_future', 'known_source') THEN 'validity'
            ELSE 'completeness' END AS dimension,
       anomaly.value AS message, listed
FROM (SELECT *, unnest(found) AS anomaly, generate_subscripts(found, 1) AS listed FROM copies)
