WITH replayed AS (
    SELECT *, (written_at, object_key, position) AS ingest_seq FROM {{bronze_read}} JOIN lake_objects USING (object_key)
), articles AS {{first_valid_copies(replayed)}}
SELECT * FROM {{facts(articles)}} ANTI JOIN stored_facts USING (article_id)
