WITH arrived AS (SELECT *, (msg_offset, topic_partition) AS ingest_seq FROM {{stream_consume}} WHERE is_valid)
SELECT * FROM {{first_valid_copies(arrived)}}
