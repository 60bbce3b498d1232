SELECT DISTINCT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date, year(full_date) AS year,
       month(full_date) AS month, day(full_date) AS day, dayname(full_date) AS weekday, quarter(full_date) AS quarter
FROM (SELECT {{iso_reading(published_at[:10])}}::DATE AS full_date FROM {{silver}})
WHERE full_date IS NOT NULL
