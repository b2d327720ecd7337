SELECT * EXCLUDE (arrived_at, payload, raw, doc)
FROM {{parsed_jobs}}
WHERE id IS NOT NULL
