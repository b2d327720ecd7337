SELECT * EXCLUDE (ingested_at, delivery_id)
FROM {{projected_deliveries}}
WHERE job_title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) = 1
