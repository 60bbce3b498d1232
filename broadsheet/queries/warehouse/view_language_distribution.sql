SELECT ['fr', 'en', 'ar', 'es', 'de', 'unknown'][language_id] AS language_code,
       ['Français', 'English', 'العربية', 'Español', 'Deutsch', 'Unknown'][language_id] AS language_name,
       count(*) AS article_count, (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS percentage
FROM stored_facts
WHERE language_id BETWEEN 1 AND 6
GROUP BY language_id
