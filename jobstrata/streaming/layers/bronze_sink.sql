SELECT unnest(string_split(coalesce(decode(payload), ''), chr(10))) AS line_text
FROM job_messages
