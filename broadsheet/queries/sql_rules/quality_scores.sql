-- Totals and scores of the rows named articles, given their anomalies.
SELECT total, passed, total - passed AS failed, duplicates,
       if(total = 0, 0, printf('%.1f', passed / total * 100)::DOUBLE) AS score,
       if(total = 0, 0, printf('%.1f', (1 - incomplete / (total * 6)) * 100)::DOUBLE) AS completeness,
       if(total = 0, 0, printf('%.1f', (1 - invalid / (total * 2)) * 100)::DOUBLE) AS validity,
       if(total = 0, 0, printf('%.1f', (1 - duplicates / total) * 100)::DOUBLE) AS coherence
FROM (
    SELECT (SELECT count(*) FROM articles) AS total,
           (SELECT count(*) FROM articles) - count(DISTINCT ingest_seq) AS passed,
           count(*) FILTER (dimension = 'coherence') AS duplicates,
           count(*) FILTER (dimension = 'completeness') AS incomplete,
           count(*) FILTER (dimension = 'validity') AS invalid
    FROM $input
)
