SELECT * FROM {{ranked_counts(country)}}
