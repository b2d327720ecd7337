WITH placed AS (
    SELECT id, lower(trim(s.country, ' ')) AS country, company.name AS company_name
    FROM silver_jobs s
    WHERE trim(s.country, ' ') <> ''
)
SELECT country, count(DISTINCT id) AS job_count, count(DISTINCT company_name) AS company_count,
       count(DISTINCT id) FILTER (countries > 1) AS shared_jobs,
       count(DISTINCT id) / (SELECT count(DISTINCT p.id) FROM placed p) AS job_share
FROM (SELECT *, count(DISTINCT country) OVER (PARTITION BY id) AS countries FROM placed)
GROUP BY country
