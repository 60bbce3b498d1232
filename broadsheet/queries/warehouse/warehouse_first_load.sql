WITH articles AS {{silver}}
SELECT * FROM {{facts(articles)}}
