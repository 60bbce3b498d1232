SELECT object_key, written_at, strlen(body) AS size_bytes,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN regexp_full_match(body, '[\t-\r ]*') THEN 'empty'
            WHEN regexp_matches(body, '^[\t-\r ]*\[') THEN 'malformed'
            ELSE 'not_an_array' END AS problem
FROM {{lake_records}}
WHERE starts_with(object_key, 'bronze/') AND ends_with(object_key, '.json') AND records IS NULL
