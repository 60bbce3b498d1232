SELECT * FROM {{ranked_counts(source)}}
