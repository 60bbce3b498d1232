SELECT gold_table, entity, coalesce(item_count, 0)::BIGINT AS item_count
FROM gold_snapshots
QUALIFY row_number() OVER (PARTITION BY gold_table, entity ORDER BY computed_at DESC) = 1
