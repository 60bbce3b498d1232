WITH per_file AS (
    SELECT object_key, count(*) AS records, sum(coalesce(length(content), 0)) AS chars FROM {{bronze_read}} GROUP BY ALL
)
SELECT source_folder, year, month, count(article_count) AS files_merged,
       count(*) - count(article_count) AS files_skipped, coalesce(sum(records), 0)::BIGINT AS record_count,
       count(records) AS origin_files, coalesce(sum(chars), 0)::BIGINT AS content_chars
FROM {{bronze_inventory}} LEFT JOIN per_file USING (object_key)
WHERE ends_with(object_key, '.json')
GROUP BY source_folder, year, month
