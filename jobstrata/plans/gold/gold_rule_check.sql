SELECT delivery_id, id, title IS NOT NULL AS is_accepted, low::DOUBLE AS salary_min, high::DOUBLE AS salary_max,
       concat_ws(',', CASE WHEN s.salary_min IS NOT NULL AND low IS NULL THEN 'salary_min' END,
                      CASE WHEN s.salary_max IS NOT NULL AND high IS NULL THEN 'salary_max' END) AS lost_salaries
FROM (
    SELECT *, try_cast(salary_min::VARCHAR AS DECIMAL(38, 6)) AS low,
           try_cast(salary_max::VARCHAR AS DECIMAL(38, 6)) AS high
    FROM silver_jobs
) s
