WITH expected AS (
    SELECT * FROM {{accepted_deliveries}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) = 1
), compared AS (
    SELECT coalesce(e.id, g.id) AS id,
           CASE WHEN g.id IS NULL THEN 'missing_in_gold' WHEN e.id IS NULL THEN 'only_in_gold' END AS absence,
           nullif(concat_ws(',',
               CASE WHEN e.application_url IS DISTINCT FROM g.application_url THEN 'application_url' END,
               CASE WHEN e.company_name IS DISTINCT FROM g.company_name THEN 'company_name' END,
               CASE WHEN e.job_description IS DISTINCT FROM g.job_description THEN 'job_description' END,
               CASE WHEN e.job_title IS DISTINCT FROM g.job_title THEN 'job_title' END,
               CASE WHEN e.location_name IS DISTINCT FROM g.location_name THEN 'location_name' END,
               CASE WHEN e.published IS DISTINCT FROM g.published THEN 'published' END,
               CASE WHEN e.salary_currency IS DISTINCT FROM g.salary_currency THEN 'salary_currency' END,
               CASE WHEN e.salary_max IS DISTINCT FROM g.salary_max THEN 'salary_max' END,
               CASE WHEN e.salary_min IS DISTINCT FROM g.salary_min THEN 'salary_min' END), '') AS unequal
    FROM expected e FULL JOIN jobs_gold g ON e.id = g.id
)
SELECT id, coalesce(absence, CASE WHEN unequal IS NULL THEN 'same' ELSE 'different' END) AS status,
       CASE WHEN absence IS NULL THEN unequal END AS differing
FROM compared
