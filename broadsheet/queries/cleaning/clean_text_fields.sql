SELECT ingest_seq, title, author, category, content FROM {{with_verdict(raw_articles)}}
