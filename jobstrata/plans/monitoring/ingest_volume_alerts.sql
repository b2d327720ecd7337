WITH delivered AS (
    SELECT coalesce(s.country, 'unknown') AS country, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date,
           count(DISTINCT delivery_id) AS counted
    FROM silver_jobs s
    GROUP BY 1, 2
), calendar AS (
    SELECT country, unnest((SELECT generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)
           FROM delivered))::DATE
           AS ingestion_date
    FROM (SELECT DISTINCT country FROM delivered)
), days AS (
    SELECT country, ingestion_date, coalesce(counted, 0) AS deliveries,
           CASE WHEN count(*) OVER earlier = 7 THEN quantile_disc(coalesce(counted, 0), 0.5)
                OVER earlier END AS baseline
    FROM calendar LEFT JOIN delivered USING (country, ingestion_date)
    WINDOW earlier AS (PARTITION BY country ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'none' WHEN deliveries = 0 THEN 'silent'
               WHEN deliveries < baseline / 2 THEN 'low'
               WHEN deliveries > baseline * 2 THEN 'high' ELSE 'none' END AS alert
FROM days
