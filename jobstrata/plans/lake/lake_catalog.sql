SELECT 'bronze_jobs' AS object_name, 'table' AS kind, 11 AS column_count, count(*) AS row_count
FROM {{bronze_external_table}}
UNION ALL SELECT 'silver_jobs', 'table', 11, count(*) FROM silver_jobs
UNION ALL SELECT 'silver_jobs_flat', 'view', 11, count(*) FROM silver_jobs
UNION ALL SELECT 'jobs_by_company', 'view', 2, count(DISTINCT company.name) FROM silver_jobs
