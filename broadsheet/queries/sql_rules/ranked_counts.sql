SELECT coalesce($input, 'unknown') AS $input, count(*) AS article_count,
       row_number() OVER (ORDER BY count(*) DESC, min(ingest_seq)) AS position
FROM {{silver}}
GROUP BY 1
