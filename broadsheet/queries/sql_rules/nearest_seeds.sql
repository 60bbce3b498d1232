-- Each dataset that a seed reaches, with the nearest seed; $input lists the seeds as ref.
WITH RECURSIVE reached(ref, seed, hops) USING KEY (ref) AS (
    SELECT DISTINCT ref, ref, 0 FROM $input
    UNION ALL
    SELECT output_ref, min(seed), min(hops) + 1
    FROM reached JOIN lineage_events ON input_ref = ref
    WHERE output_ref NOT IN (SELECT ref FROM recurring.reached)
    GROUP BY output_ref
)
SELECT * FROM reached
