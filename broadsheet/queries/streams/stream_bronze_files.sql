WITH records AS {{bronze_read}}
SELECT coalesce(source, 'unknown') AS source, count(DISTINCT object_key) AS files, count(*) AS records,
       count(*) FILTER (reason IS NULL) AS usable, max(written_at) AS last_written_at
FROM {{with_verdict(records)}} JOIN lake_objects USING (object_key)
GROUP BY 1
