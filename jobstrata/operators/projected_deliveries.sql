-- Each Silver delivery in Gold's columns.
SELECT id, title AS job_title, location AS location_name, instant AS published, description AS job_description,
       application_url, company.name AS company_name, salary_min, salary_max, salary_currency,
       ingested_at, delivery_id
FROM (SELECT *, {{iso_instant}} AS instant FROM silver_jobs)
