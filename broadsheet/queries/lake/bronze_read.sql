SELECT object_key, position, unnest({{article_members(record)}})
FROM (SELECT object_key, generate_subscripts(records, 1) AS position, unnest(records) AS record FROM {{lake_records}})
WHERE starts_with(object_key, 'bronze/') AND ends_with(object_key, '.json')
