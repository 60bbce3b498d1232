WITH datasets AS (
    SELECT DISTINCT unnest([input_ref, output_ref]) AS ref
    FROM lineage_events WHERE input_ref IS NOT NULL AND output_ref IS NOT NULL
), origins AS (
    SELECT ref FROM datasets EXCEPT SELECT output_ref FROM lineage_events WHERE input_ref <> output_ref
)
SELECT ref AS dataset_ref, seed AS origin_ref, hops FROM datasets LEFT JOIN {{nearest_seeds(origins)}} USING (ref)
