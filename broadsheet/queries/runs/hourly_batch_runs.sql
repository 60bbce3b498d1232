WITH kept AS (
    SELECT *, timezone('UTC', batch_at) AS now FROM {{valid_copies(raw_articles)}}
    QUALIFY row_number() OVER (PARTITION BY batch_at, article_id ORDER BY ingest_seq) = 1
), judged AS (
    SELECT ingest_seq,
           article_id IS NOT NULL AND article_id NOT IN (SELECT article_id FROM stored_facts)
               AND batch_at = min(batch_at) OVER (PARTITION BY article_id) AS is_new,
           len(failures) = 0
               AND ingest_seq = min(ingest_seq) OVER (PARTITION BY batch_at, coalesce(article_id, url, '')) AS passes
    FROM {{with_checks(kept)}}
), batches AS (
    SELECT batch_at, count(*) AS raw_count, count(passes) AS silver_count, count(*) FILTER (is_new) AS new_facts,
           if(silver_count = 0, 0, printf('%.1f', count(*) FILTER (passes) / silver_count * 100)::DOUBLE) AS score
    FROM raw_articles LEFT JOIN judged USING (ingest_seq)
    GROUP BY batch_at
)
SELECT * EXCLUDE (score),
       ((SELECT count(*) FROM stored_facts) + sum(new_facts) OVER (ORDER BY batch_at))::BIGINT AS total_facts,
       score AS quality_score, score < 70 AS below_threshold
FROM batches
