WITH articles AS {{silver}}
SELECT keyword, sum(occurrences)::BIGINT AS occurrences, count(*) AS article_count
FROM {{ranked_keywords(articles)}}
GROUP BY keyword
