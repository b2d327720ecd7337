-- The dates of each job's first and last delivery.
SELECT (min(ingested_at) AT TIME ZONE 'UTC')::DATE AS first_date,
       (max(ingested_at) AT TIME ZONE 'UTC')::DATE AS last_date
FROM silver_jobs
GROUP BY id
