SELECT row_number() OVER (ORDER BY job_count DESC, company_name)::INTEGER AS place, company_name, job_count
FROM {{jobs_by_company}}
QUALIFY place <= 10
