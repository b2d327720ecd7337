SELECT DISTINCT delivery_id, id, concat_ws(',',
    CASE WHEN trim(id, ' ') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(trim(title, ' '), '') = '' THEN 'missing_title' END,
    CASE WHEN coalesce(trim(company.name, ' '), '') = '' THEN 'missing_company' END,
    CASE WHEN published IS NOT NULL AND instant IS NULL THEN 'invalid_date' END,
    CASE WHEN isfinite(salary_min) AND isfinite(salary_max) AND salary_min > salary_max THEN 'inverted_salary' END
) AS reasons
FROM (SELECT *, {{iso_instant}} AS instant FROM silver_jobs)
WHERE reasons <> ''
