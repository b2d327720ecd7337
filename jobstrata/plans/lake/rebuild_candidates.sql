-- Every row that a rebuild from Bronze may choose for Gold: ties on the publication time are open.
WITH rebuilt AS (
    SELECT job.*, count(*) OVER (PARTITION BY job.id) AS silver_rows
    FROM (SELECT CASE WHEN json_valid(line_text) THEN json(line_text) END AS doc FROM {{bronze_sink}}),
         {{job_fields}} job
    WHERE job.id IS NOT NULL
)
SELECT DISTINCT id, silver_rows, instant AS published, title AS job_title, location AS location_name, company_name
FROM (SELECT *, {{iso_instant}} AS instant FROM rebuilt)
WHERE title IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id ORDER BY instant DESC NULLS LAST) = 1
