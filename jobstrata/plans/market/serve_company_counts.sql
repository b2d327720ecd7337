SELECT * FROM {{distinct_jobs_by_company}}
