SELECT category, count(*) AS article_count, list(title ORDER BY ingest_seq)[:3] AS sample_titles,
       list_sort(list_distinct(list(nullif(source, '')))) AS sources,
       row_number() OVER (ORDER BY count(*) DESC, min(ingest_seq)) AS position
FROM {{silver}}
GROUP BY category
QUALIFY position <= 10
