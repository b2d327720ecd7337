WITH jobs AS (
    SELECT *, {{iso_instant}} AS instant
    FROM (SELECT f.*, job.* FROM {{found_jobs}} f, {{job_fields}} job)
    WHERE id IS NOT NULL AND title IS NOT NULL
)
SELECT id, title AS job_title, company_name, location AS location_name, instant AS published, started_at AS updated_at
FROM jobs
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY started_at DESC, run_id DESC, place DESC, page_no DESC, item_no DESC
) = 1
UNION ALL
SELECT id, job_title, company_name, location_name, published, updated_at
FROM jobs_gold
WHERE id NOT IN (SELECT id FROM jobs)
