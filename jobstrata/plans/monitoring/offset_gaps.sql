SELECT partition_id, lag(msg_offset) OVER offsets + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER offsets - 1 AS missing_count,
       lag(arrived_at) OVER offsets AS before_at, arrived_at AS after_at
FROM job_messages
WINDOW offsets AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
