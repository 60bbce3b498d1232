SELECT topic_partition, count(*) AS messages, count(*) FILTER (is_valid) AS valid_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{stream_consume}}
GROUP BY topic_partition
