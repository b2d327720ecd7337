WITH RECURSIVE jobs AS (
    SELECT id, published, nullif(trim(application_url, ' '), '') AS url,
           nullif(lower(trim(company_name, ' ')), '') AS company,
           nullif(lower(trim(job_title, ' ')), '') AS title, nullif(lower(trim(location_name, ' ')), '') AS place
    FROM jobs_gold
), links AS (
    SELECT a.id AS here, b.id AS there FROM jobs a JOIN jobs b USING (url)
    UNION SELECT a.id, b.id FROM jobs a JOIN jobs b USING (company, title, place)
), reach AS (
    SELECT id, id AS other FROM jobs
    UNION SELECT reach.id, there FROM reach JOIN links ON here = other
)
SELECT reach.id, min(other) AS cluster_id, count(*) AS cluster_size, min(published) AS first_published
FROM reach JOIN jobs ON jobs.id = other
GROUP BY reach.id
