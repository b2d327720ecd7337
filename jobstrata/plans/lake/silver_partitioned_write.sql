SELECT coalesce(nullif(lower(trim(s.country, ' ')), ''), 'unknown') AS country,
       (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date,
       count(*) AS row_count, count(DISTINCT id) AS job_count
FROM silver_jobs s
GROUP BY 1, 2
