SELECT first(delivery_id ORDER BY ingested_at, delivery_id) AS delivery_id, id, country,
       (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date, count(*) AS copies,
       max(ingested_at) AS last_ingested_at
FROM silver_jobs
GROUP BY ingestion_date, country, id, title, location, published, description, application_url, has_remote,
         salary_min, salary_max, salary_currency, company.name
