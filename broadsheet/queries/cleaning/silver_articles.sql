SELECT ingest_seq, article_id, title, author, published_at, category, content, content_length,
       source, url, language, country, scraped_at, layer
FROM {{silver}}
