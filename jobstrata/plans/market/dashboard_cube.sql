SELECT grouping(company_name, location_name, month_start)::INTEGER AS rolled_up, company_name, location_name,
       month_start,
       count(*) AS job_count, count(coalesce(salary_min, salary_max)) AS with_salary, max(published) AS latest_published
FROM (SELECT *, date_trunc('month', published AT TIME ZONE 'UTC')::DATE AS month_start FROM jobs_gold)
GROUP BY CUBE (company_name, location_name, month_start)
HAVING count(*) > 0
