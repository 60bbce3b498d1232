WITH messages AS (
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN msg_value END AS object
    FROM (SELECT DISTINCT * FROM topic_messages)
)
SELECT topic_partition, msg_offset, sent_at, msg_key, object IS NOT NULL AS is_valid,
       unnest({{article_members(object)}}),
       object->>'ingested_at' AS ingested_at, object->>'ingestion_mode' AS ingestion_mode
FROM messages
