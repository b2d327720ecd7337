SELECT location_name,
       row_number() OVER (PARTITION BY location_name ORDER BY count(*) DESC, company_name)::INTEGER AS place,
       company_name, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS location_share
FROM jobs_gold
WHERE trim(location_name, ' ') <> '' AND trim(company_name, ' ') <> ''
GROUP BY location_name, company_name
QUALIFY place <= 3
