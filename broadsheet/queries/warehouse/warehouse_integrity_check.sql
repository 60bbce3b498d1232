WITH ids AS (
    SELECT 'source_id' AS reference, source_id AS id, source_id IN (SELECT source_id FROM stored_sources) AS valid
    FROM stored_facts
    UNION ALL SELECT 'category_id', category_id, category_id IN (SELECT category_id FROM stored_categories)
    FROM stored_facts
    UNION ALL SELECT 'language_id', language_id, language_id BETWEEN 1 AND 6 FROM stored_facts
    UNION ALL SELECT 'date_id', date_id, {{iso_reading(date_id::VARCHAR)}} IS NOT NULL FROM stored_facts
)
SELECT reference, count(ids.reference) - count(id) AS null_count, count(id) FILTER (valid) AS matched_count,
       count(id) FILTER (NOT valid) AS orphan_count, count(DISTINCT id) FILTER (NOT valid) AS orphan_values
FROM (SELECT unnest(['source_id', 'category_id', 'language_id', 'date_id']) AS reference)
LEFT JOIN ids USING (reference)
GROUP BY reference
