-- Each skill message with the event's fields and its cleaned skills.
SELECT partition_id, msg_offset, arrived_at,
       doc ->> '$.job_id' AS job_id,
       doc ->> '$.title' AS title,
       CASE WHEN json_type(doc, '$.skills') = 'ARRAY' THEN doc ->> '$.skills[*]' END AS skills,
       list_distinct([lower(trim(s, ' ')) FOR s IN skills IF trim(s, ' ') <> '']) AS clean_skills,
       try_cast((doc -> '$.timestamp')::VARCHAR AS DOUBLE) AS epoch_seconds
FROM (SELECT *, decode(payload) AS raw, CASE WHEN json_valid(raw) THEN json(raw) END AS doc FROM skill_messages)
