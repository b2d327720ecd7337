SELECT currency, skill, count(*) FILTER (is_asked) AS jobs_with, count(*) FILTER (NOT is_asked) AS jobs_without,
       median(pay) FILTER (is_asked) AS median_with, median(pay) FILTER (NOT is_asked) AS median_without,
       median_with / median_without AS pay_ratio
FROM (SELECT currency, pay, job_description AS text FROM {{priced_jobs}} WHERE job_description IS NOT NULL),
     {{skill_verdicts}}
GROUP BY currency, skill
