WITH RECURSIVE names AS (
    SELECT company.name AS company_name, count(DISTINCT id) AS job_count,
           regexp_replace(lower(company.name), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM silver_jobs
    WHERE company.name IS NOT NULL
    GROUP BY company.name
), shortened AS (
    SELECT company_name, gap, form[:gap - 1] || form[gap + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(form))) AS gap FROM names WHERE length(form) >= 8)
), pairs AS (
    SELECT a.company_name AS here, b.company_name AS there FROM names a JOIN names b USING (form) WHERE form <> ''
    UNION SELECT a.company_name, b.company_name FROM shortened a JOIN shortened b USING (gap, rest)
    UNION SELECT a.company_name, b.company_name
          FROM shortened a JOIN names b ON b.form = a.rest WHERE length(b.form) >= 8
), reach AS (
    SELECT company_name, company_name AS other FROM names
    UNION
    SELECT company_name, there
    FROM reach JOIN (SELECT here, there FROM pairs UNION SELECT there, here FROM pairs) ON here = other
)
SELECT n.company_name, n.job_count, first(o.company_name ORDER BY o.job_count DESC, o.company_name) AS canonical_name,
       count(*) AS cluster_size
FROM reach r JOIN names n USING (company_name) JOIN names o ON o.company_name = r.other
GROUP BY n.company_name, n.job_count
