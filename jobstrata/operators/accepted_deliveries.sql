-- The deliveries that Gold accepts, with the salaries that it would store.
SELECT * REPLACE (
    try_cast(salary_min::VARCHAR AS DECIMAL(38, 6)) AS salary_min,
    try_cast(salary_max::VARCHAR AS DECIMAL(38, 6)) AS salary_max
)
FROM {{projected_deliveries}}
WHERE job_title IS NOT NULL
