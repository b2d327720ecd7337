SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id)::INTEGER AS place,
       id, job_title, company_name, location_name, published
FROM jobs_gold
QUALIFY place <= 10
