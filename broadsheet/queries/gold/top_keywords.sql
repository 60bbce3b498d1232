WITH articles AS {{silver}}
SELECT * FROM {{keyword_ranking(articles)}}
