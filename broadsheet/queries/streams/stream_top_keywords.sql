WITH articles AS {{streamed_silver}}
SELECT * FROM {{keyword_ranking(articles)}}
