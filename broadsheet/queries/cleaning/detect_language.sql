SELECT ingest_seq, {{detected_language}} AS language FROM {{with_verdict(raw_articles)}}
