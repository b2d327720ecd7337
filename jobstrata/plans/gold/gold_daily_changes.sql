WITH batches AS (
    SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date
    FROM {{accepted_deliveries}}
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_date ORDER BY ingested_at DESC, delivery_id DESC) = 1
), states AS (
    SELECT id, ingestion_date,
           struct_pack(job_title, location_name, published, job_description, application_url, company_name,
                       salary_min, salary_max, salary_currency) AS state
    FROM (SELECT * FROM batches UNION ALL BY NAME SELECT * FROM jobs_gold)
), effects AS (
    SELECT ingestion_date,
           CASE WHEN before IS NULL THEN 'inserted'
                WHEN before IS DISTINCT FROM state THEN 'changed' ELSE 'unchanged' END AS effect
    FROM (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY ingestion_date NULLS FIRST) AS before FROM states)
    WHERE ingestion_date IS NOT NULL
    UNION ALL
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE, 'rejected'
    FROM (SELECT DISTINCT delivery_id, ingested_at FROM silver_jobs WHERE title IS NULL)
)
SELECT *, ((SELECT count(*) FROM jobs_gold) + sum(inserted) OVER (ORDER BY ingestion_date))::BIGINT AS gold_rows
FROM (
    SELECT ingestion_date,
           count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
           count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'rejected') AS rejected
    FROM effects
    GROUP BY ingestion_date
)
