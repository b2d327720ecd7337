SELECT company.name AS company_name, count(*) AS job_count
FROM silver_jobs
GROUP BY company_name
HAVING company_name IS NOT NULL
