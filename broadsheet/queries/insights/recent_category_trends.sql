SELECT *, recent_count - previous_count AS change, row_number() OVER (ORDER BY recent_count DESC, category) AS position
FROM (
    SELECT category, count(*) FILTER (day >= '2026-01-12') AS recent_count,
           count(*) FILTER (day < '2026-01-12') AS previous_count
    FROM (SELECT category, {{calendar_day}} AS day FROM {{silver}})
    WHERE day BETWEEN '2026-01-05' AND '2026-01-18'
    GROUP BY category
)
