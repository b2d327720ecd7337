SELECT * EXCLUDE (company), company.name AS company_name FROM silver_jobs
