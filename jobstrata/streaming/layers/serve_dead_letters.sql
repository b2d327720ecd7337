SELECT partition_id, msg_offset, arrived_at, raw, 'Unable to parse job payload or missing job id' AS error
FROM {{parsed_jobs}}
WHERE id IS NULL
