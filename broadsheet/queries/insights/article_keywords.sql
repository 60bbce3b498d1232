WITH articles AS {{silver}}
SELECT ingest_seq, keyword_rank, keyword, occurrences FROM {{ranked_keywords(articles)}} WHERE keyword_rank <= 10
