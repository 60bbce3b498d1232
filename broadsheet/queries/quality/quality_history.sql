SELECT * EXCLUDE (report_json), row_number() OVER (ORDER BY checked_at DESC NULLS LAST, log_id) AS position
FROM quality_log
QUALIFY position <= 10
