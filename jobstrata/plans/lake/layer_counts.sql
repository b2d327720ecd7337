SELECT 'bronze' AS layer, count(*) AS row_count FROM {{bronze_sink}}
UNION ALL SELECT 'silver', count(*) FROM silver_jobs
UNION ALL SELECT 'gold', count(*) FROM jobs_gold
