SELECT * EXCLUDE (file_name, line_no)
FROM (
    SELECT 'dump' AS source, * EXCLUDE (doc) FROM {{dump_records}}
    UNION ALL BY NAME
    SELECT 'legacy' AS source, file_name, item_no AS line_no, job.id, job.title, job.description,
           job.salary_min, job.salary_max,
           doc ->> '$.location.display_name' AS location, doc ->> '$.created' AS published,
           doc ->> '$.redirect_url' AS application_url, doc ->> '$.company.display_name' AS company_name
    FROM {{advert_items}}, {{job_fields}} job
)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM silver_jobs)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, file_name DESC, line_no DESC) = 1
