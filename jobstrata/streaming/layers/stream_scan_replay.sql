SELECT partition_id, msg_offset, arrived_at, decode(payload) AS raw
FROM job_messages
