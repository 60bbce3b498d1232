WITH objects AS (
    SELECT *, [
        list_filter(split(object_key, '/'), lambda segment: starts_with(segment, name))[1][length(name) + 1:]
        FOR name IN ['source=', 'year=', 'month=', 'day=', 'hour=']
    ] AS written, [CASE WHEN regexp_full_match(v, '[0-9]{1,4}') THEN v::INT END FOR v IN written] AS numbers
    FROM {{lake_records}}
)
SELECT object_key, written[1] AS source_folder, numbers[2] AS year, numbers[3] AS month, numbers[4] AS day,
       numbers[5] AS hour, strlen(body) AS size_bytes, len(records) AS article_count
FROM objects
WHERE starts_with(object_key, 'bronze/')
