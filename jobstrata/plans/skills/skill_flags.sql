SELECT delivery_id, id, title AS job_title, COLUMNS('^requires_')
FROM {{flagged_deliveries}}
