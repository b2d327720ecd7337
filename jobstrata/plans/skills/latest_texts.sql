-- Each job's last non-null description, and when the job was first seen.
SELECT id, min(ingested_at) AS first_seen,
       last(description ORDER BY ingested_at, delivery_id) FILTER (description IS NOT NULL) AS text
FROM silver_jobs
GROUP BY id
HAVING text IS NOT NULL
