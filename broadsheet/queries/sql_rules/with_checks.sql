-- Rows that have a column now, with the message of each failed check and the list of those that failed.
WITH checked AS (
    SELECT *, struct_pack(
        title := CASE WHEN NOT regexp_matches(coalesce(title, ''),
            '(?s)[^\t-\r\x1c-\x1f\x{85}\p{Z}].+[^\t-\r\x1c-\x1f\x{85}\p{Z}]') THEN 'MISSING_TITLE' END,
        content := CASE WHEN coalesce(length(content), 0) < 100 THEN 'CONTENT_TOO_SHORT (< 100 chars)'
            WHEN len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')) < 30
            THEN 'CONTENT_TOO_SHORT (< 30 words)' END,
        date := CASE WHEN concat(published_at, scraped_at) = '' THEN 'MISSING_DATE' END,
        url := CASE WHEN coalesce(url, '') = '' THEN 'MISSING_URL'
            WHEN NOT regexp_full_match(url, 'https?://[^\t-\r\x1c-\x1f\x{85}\p{Z}/$.?#].[^\t-\r\x1c-\x1f\x{85}\p{Z}]*')
            THEN 'INVALID_URL: ' || url[:80] END,
        source := CASE WHEN coalesce(source, '') = '' THEN 'MISSING_SOURCE' END,
        language := CASE WHEN coalesce(language, '') IN ('', 'unknown') THEN 'MISSING_LANGUAGE' END,
        date_not_future := CASE WHEN published_at = '' THEN NULL
            WHEN {{iso_reading(published_at)}} IS NULL THEN 'INVALID_DATE_FORMAT: ' || published_at
            WHEN {{iso_reading(published_at)}} > now THEN 'FUTURE_DATE: ' || published_at END,
        known_source := CASE WHEN NOT EXISTS (FROM news_sites s WHERE s.is_known AND s.source = a.source)
            THEN concat('UNKNOWN_SOURCE: ', source) END
    ) AS checks
    FROM $input AS a
)
SELECT *, list_filter(map_entries(checks::JSON::MAP(VARCHAR, VARCHAR)), lambda c: c.value IS NOT NULL) AS failures
FROM checked
