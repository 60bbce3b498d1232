SELECT ingest_seq, article_id, nullif(source, '') AS source, category, language, word_count,
       (word_count / 200)::FLOAT AS reading_time_min, is_long_form,
       CASE WHEN published_at LIKE '____-__-__T__:__:__' THEN {{iso_reading(published_at)}} END AS published_at_ts,
       year(published_at_ts) AS pub_year, month(published_at_ts) AS pub_month, day(published_at_ts) AS pub_day,
       dayname(published_at_ts) AS pub_weekday
FROM {{silver}}
