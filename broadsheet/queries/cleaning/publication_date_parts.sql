SELECT ingest_seq, {{iso_reading(published_at)}} AS published_ts,
       year(published_ts) AS pub_year, month(published_ts) AS pub_month, day(published_ts) AS pub_day,
       dayname(published_ts) AS pub_weekday, hour(published_ts) AS pub_hour
FROM {{normalize_dates}}
