SELECT row_number() OVER (ORDER BY ingested_at, delivery_id)::INTEGER AS place,
       delivery_id, ingested_at, id, title, location, company.name AS company_name
FROM silver_jobs
QUALIFY place <= 20
