SELECT keyword, count(*) AS frequency,
       row_number() OVER (ORDER BY count(*) DESC, min((ingest_seq, keyword_rank))) AS position
FROM {{ranked_keywords($input)}}
WHERE keyword_rank <= 20
GROUP BY keyword
QUALIFY position <= 30
