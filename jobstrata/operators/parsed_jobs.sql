-- Each job message with its text, its JSON value and the job's fields.
SELECT m.*, job.*
FROM (
    SELECT *, decode(payload) AS raw, CASE WHEN json_valid(raw) THEN json(raw) END AS doc
    FROM job_messages
) m, {{job_fields}} job
