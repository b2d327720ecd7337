WITH firsts AS (
    SELECT * FROM silver_jobs QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at, delivery_id) = 1
)
SELECT coalesce(f.country, 'unknown') AS country,
       date_trunc('week', ingested_at AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS job_count, count(*) FILTER (lag_hours IS NULL) AS undated,
       count(*) FILTER (lag_hours < 0) AS future_dated,
       quantile_cont(lag_hours, 0.5) FILTER (lag_hours >= 0) AS median_hours,
       quantile_cont(lag_hours, 0.95) FILTER (lag_hours >= 0) AS p95_hours
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us({{iso_instant}})) / 3600000000 AS lag_hours FROM firsts) f
GROUP BY 1, 2
