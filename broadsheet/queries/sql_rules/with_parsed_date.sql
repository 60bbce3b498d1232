-- Rows with parsed_date, their published_at as ISO text if it has one of the known formats.
WITH written AS (
    SELECT *, lower(trim(regexp_replace(published_at[:25], '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS head
    FROM $input
)
SELECT * EXCLUDE (head), strftime(CASE
    WHEN regexp_full_match(head, '[1-9]\d{3}-\d\d?-\d\d?t\d\d?:\d\d?:[0-5]?\d(z|[+-]\d\d:?\d\d)?')
        THEN try_strptime(regexp_extract(head, '^.*?t\d+:\d+:\d+'), '%Y-%m-%dt%H:%M:%S')
    WHEN regexp_full_match(head, '[1-9]\d{3}-\d\d?-\d\d? \d\d?:\d\d?:[0-5]?\d')
        THEN try_strptime(head, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(head, '\d\d?/\d\d?/[1-9]\d{3}( \d\d?:\d\d?)?')
        THEN try_strptime(head, ['%d/%m/%Y %H:%M', '%d/%m/%Y'])
    WHEN regexp_full_match(head, '[a-z]+ \d\d?, [1-9]\d{3}') THEN try_strptime(head, '%B %d, %Y')
END, '%Y-%m-%dT%H:%M:%S') AS parsed_date
FROM written
