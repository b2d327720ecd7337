SELECT company_name, count(DISTINCT id) AS job_count, count(DISTINCT delivery_id) AS deliveries,
       deliveries / job_count AS deliveries_per_job, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (
    SELECT *, first_value(company.name)
           OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) AS company_name
    FROM silver_jobs
)
WHERE company_name IS NOT NULL
GROUP BY company_name
