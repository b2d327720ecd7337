SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date,
       count(*) FILTER (NOT archived) AS kept_rows, count(*) FILTER (archived) AS archived_rows
FROM (
    SELECT ingested_at,
           ingested_at < max(ingested_at) OVER () - INTERVAL 720 HOURS
           AND rank() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) > 1 AS archived
    FROM silver_jobs
)
GROUP BY ingestion_date
