-- The language of a row with cleaned content.
SELECT coalesce(CASE
    WHEN length(content) < 30 THEN NULL
    WHEN 5 * length(regexp_replace(content, '[^\x{0600}-\x{06FF}]', '', 'g')) > length(content) THEN 'ar'
    WHEN french > english THEN 'fr'
    WHEN english > 0 THEN 'en'
END, nullif(language, ''), 'unknown')
FROM (
    SELECT len(list_intersect(words, split('le la les de du en est une que pour dans', ' '))) AS french,
           len(list_intersect(words, split('the a an is was are for in of and to', ' '))) AS english
    FROM (SELECT {{lowered_words(content)}}[:100] AS words)
)
