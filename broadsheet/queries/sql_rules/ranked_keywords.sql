-- Each silver article's distinct keywords with their occurrences and rank.
WITH stop_words(code, listed) AS (VALUES
    ('fr', 'dans pour avec leur leurs elle elles nous vous mais donc plus très bien tout aussi comme même'),
    ('en', 'with were been being have does will would could should might shall'),
    ('en', 'this that these those they what which when where from'),
    ('ar', 'التي الذي')
), uses AS (
    SELECT ingest_seq, language, unnest(words) AS keyword, generate_subscripts(words, 1) AS place
    FROM (SELECT *, {{lowered_words(title || ' ' || content)}} AS words FROM $input)
)
SELECT ingest_seq, keyword, count(*) AS occurrences,
       row_number() OVER (PARTITION BY ingest_seq ORDER BY count(*) DESC, min(place)) AS keyword_rank
FROM uses
WHERE regexp_full_match(keyword, '[a-z\x{C0}-\x{FF}\x{0621}-\x{064A}]{4,}') AND NOT EXISTS (
    FROM (SELECT code, unnest(split(listed, ' ')) AS word FROM stop_words)
    WHERE word = keyword AND (code = language OR language NOT IN ('fr', 'en', 'ar')))
GROUP BY ingest_seq, keyword
