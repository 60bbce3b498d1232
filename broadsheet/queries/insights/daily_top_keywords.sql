SELECT day, language, row_number() OVER (PARTITION BY day, language ORDER BY count(*) DESC, keyword) AS position,
       keyword, count(*) AS frequency
FROM {{dated_keywords}}
GROUP BY day, language, keyword
QUALIFY position <= 10
