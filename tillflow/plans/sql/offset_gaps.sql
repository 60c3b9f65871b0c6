SELECT entity, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER in_log - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count, msg_time AS time_before,
       lead(msg_time) OVER in_log AS time_after
FROM raw_messages
WINDOW in_log AS (PARTITION BY entity, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
