SELECT * EXCLUDE (partition_id, msg_offset, arrived_at, payload, raw, doc), arrived_at, partition_id, msg_offset,
       count(*) OVER (PARTITION BY id) AS message_count
FROM {{parsed_jobs}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
