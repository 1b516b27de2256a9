SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_messages,
       lag(msg_time) OVER in_order AS time_before, msg_time AS time_after
FROM raw_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
