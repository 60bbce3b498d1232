WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, keyword, count(*) AS frequency
    FROM {{dated_keywords}} GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.frequency, 0) AS previous_frequency, this.frequency - previous_frequency AS gain
    FROM weekly this
    LEFT JOIN weekly earlier ON earlier.keyword = this.keyword AND earlier.week_start = this.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, keyword) AS position,
       keyword, frequency, previous_frequency, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 30
