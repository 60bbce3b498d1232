SELECT language, article_count,
       printf('%.2f', article_count / sum(article_count) OVER () * 100)::DOUBLE AS percentage, position
FROM {{ranked_counts(language)}}
