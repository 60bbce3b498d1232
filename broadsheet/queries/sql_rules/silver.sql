SELECT * FROM {{first_valid_copies(raw_articles)}}
