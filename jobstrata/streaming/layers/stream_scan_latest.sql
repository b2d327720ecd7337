SELECT partition_id, msg_offset, arrived_at, decode(payload) AS raw
FROM skill_messages
WHERE arrived_at >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
