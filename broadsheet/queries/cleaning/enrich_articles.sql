SELECT ingest_seq, article_id, word_count, content_length AS char_count,
       len(split(title, ' ')) AS title_word_count, reading_time_min, is_long_form,
       pub_year, pub_month, pub_day, pub_weekday, pub_hour
FROM {{silver}} JOIN {{publication_date_parts}} USING (ingest_seq)
