WITH compared AS (
    SELECT *, row_number() OVER deliveries AS delivery_no, concat_ws(',',
        CASE WHEN application_url IS DISTINCT FROM lag(application_url) OVER deliveries THEN 'application_url' END,
        CASE WHEN company.name IS DISTINCT FROM lag(company.name) OVER deliveries THEN 'company' END,
        CASE WHEN description IS DISTINCT FROM lag(description) OVER deliveries THEN 'description' END,
        CASE WHEN has_remote IS DISTINCT FROM lag(has_remote) OVER deliveries THEN 'has_remote' END,
        CASE WHEN location IS DISTINCT FROM lag(location) OVER deliveries THEN 'location' END,
        CASE WHEN published IS DISTINCT FROM lag(published) OVER deliveries THEN 'published' END,
        CASE WHEN salary_currency IS DISTINCT FROM lag(salary_currency) OVER deliveries THEN 'salary_currency' END,
        CASE WHEN salary_max IS DISTINCT FROM lag(salary_max) OVER deliveries THEN 'salary_max' END,
        CASE WHEN salary_min IS DISTINCT FROM lag(salary_min) OVER deliveries THEN 'salary_min' END,
        CASE WHEN title IS DISTINCT FROM lag(title) OVER deliveries THEN 'title' END) AS changes
    FROM (SELECT DISTINCT * FROM silver_jobs)
    WINDOW deliveries AS (PARTITION BY id ORDER BY ingested_at, delivery_id)
), numbered AS (
    SELECT *, count(*) FILTER (delivery_no = 1 OR changes <> '')
           OVER (PARTITION BY id ORDER BY delivery_no) AS version_no
    FROM compared
)
SELECT id, version_no, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS deliveries,
       CASE WHEN version_no > 1 THEN max(changes) END AS changed_fields,
       first(title) AS title, first(salary_min) AS salary_min, first(salary_max) AS salary_max
FROM numbered
GROUP BY id, version_no
