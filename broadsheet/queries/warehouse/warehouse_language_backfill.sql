WITH replayed AS (
    SELECT *, (written_at, object_key, position) AS ingest_seq FROM {{bronze_read}} JOIN lake_objects USING (object_key)
), found AS (
    SELECT article_id, coalesce(list_position(['fr', 'en', 'ar', 'es', 'de'], language), 6) AS found_id
    FROM {{first_valid_copies(replayed)}}
)
SELECT article_id, title, coalesce(language_id, found_id) AS language_id, loaded_at,
       CASE WHEN language_id IS NOT NULL THEN 'kept' WHEN found_id IS NULL THEN 'no_text' ELSE 'filled' END AS outcome
FROM stored_facts LEFT JOIN found USING (article_id)
