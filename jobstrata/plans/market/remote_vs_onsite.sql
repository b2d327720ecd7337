SELECT coalesce(j.country, 'unknown') AS country,
       date_trunc('month', first_seen AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) FILTER (has_remote) AS remote_jobs, count(*) FILTER (NOT has_remote) AS onsite_jobs,
       count(*) FILTER (has_remote IS NULL) AS unstated_jobs,
       remote_jobs / nullif(remote_jobs + onsite_jobs, 0) AS remote_share
FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY id) AS first_seen
    FROM silver_jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) = 1
) j
GROUP BY 1, 2
