-- The messages that Gold accepts, as the rows that it would store.
SELECT id, title AS job_title, location AS location_name, instant AS published, description AS job_description,
       application_url, company_name,
       try_cast(salary_min::VARCHAR AS DECIMAL(38, 6)) AS salary_min,
       try_cast(salary_max::VARCHAR AS DECIMAL(38, 6)) AS salary_max,
       salary_currency, arrived_at AS updated_at, partition_id, msg_offset
FROM (SELECT *, {{iso_instant}} AS instant FROM {{parsed_jobs}})
WHERE id IS NOT NULL AND title IS NOT NULL
