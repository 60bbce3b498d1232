WITH articles AS (FROM raw_articles), found AS {{quality_anomalies}}
SELECT * FROM {{quality_scores(found)}} POSITIONAL JOIN (
    SELECT count(*) FILTER (check_name = 'title') AS failed_title,
           count(*) FILTER (check_name = 'content') AS failed_content,
           count(*) FILTER (check_name = 'date') AS failed_date,
           count(*) FILTER (check_name = 'url') AS failed_url,
           count(*) FILTER (check_name = 'source') AS failed_source,
           count(*) FILTER (check_name = 'language') AS failed_language,
           count(*) FILTER (check_name = 'date_not_future') AS failed_date_not_future,
           count(*) FILTER (check_name = 'known_source') AS failed_known_source
    FROM found
)
