SELECT job_id, title, skill_count, skill_list
FROM {{parse_skill_events}} JOIN skill_messages USING (partition_id, msg_offset)
WHERE arrived_at >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
