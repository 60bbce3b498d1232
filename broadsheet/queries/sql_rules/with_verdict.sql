-- Raw rows with cleaned text fields and the reason, if any, to reject them.
SELECT *, CASE WHEN coalesce(length(title), 0) < 5 THEN 'no_title'
               WHEN coalesce(length(content), 0) < 100 THEN 'content_too_short' END AS reason
FROM (
    SELECT * REPLACE ({{cleaned(title)}} AS title, {{cleaned(author)}} AS author,
                      {{cleaned(category)}} AS category, {{cleaned(content)}} AS content)
    FROM $input
)
