SELECT * FROM {{ranked_counts(category)}}
