-- The lake's objects with their records, or null where the body isn't an array of objects.
SELECT *, CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
               THEN elements END AS records
FROM (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM lake_objects
)
