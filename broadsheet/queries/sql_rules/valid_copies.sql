-- Every valid raw row in its silver form, with its measures.
WITH checked AS {{with_verdict($input)}}
SELECT * REPLACE (coalesce(category, 'Non classé') AS category,
                  coalesce(parsed_date, nullif(published_at, '')) AS published_at,
                  {{detected_language}} AS language),
       coalesce(nullif(raw.language, ''), 'unknown') AS declared,
       length(content) AS content_length, 'silver' AS layer, len(split(content, ' ')) AS word_count,
       printf('%.1f', word_count / 200)::DOUBLE AS reading_time_min, word_count > 800 AS is_long_form
FROM {{with_parsed_date(checked)}} AS raw
WHERE reason IS NULL
