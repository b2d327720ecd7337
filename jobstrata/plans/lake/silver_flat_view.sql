SELECT id, title AS job_title, location AS location_name, {{iso_instant}} AS published_at,
       description AS job_description, application_url, has_remote, salary_min, salary_max, salary_currency,
       company.name AS company_name
FROM silver_jobs
