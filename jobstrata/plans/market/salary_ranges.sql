SELECT currency, lower(trim(job_title, ' ')) AS title, count(*) AS job_count,
       min(salary_min)::DOUBLE AS lowest, max(salary_max)::DOUBLE AS highest, avg(pay) AS mean_pay,
       quantile_cont(pay, 0.25) AS p25_pay, quantile_cont(pay, 0.5) AS median_pay, quantile_cont(pay, 0.75) AS p75_pay
FROM {{priced_jobs}}
GROUP BY currency, title
