-- The silver articles among raw rows.
SELECT * FROM {{valid_copies($input)}}
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) = 1
