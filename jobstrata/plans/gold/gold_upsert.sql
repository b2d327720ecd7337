WITH batch AS (
    SELECT * EXCLUDE (ingested_at, delivery_id), ingested_at AS updated_at
    FROM {{accepted_deliveries}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) = 1
)
SELECT * REPLACE (salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max)
FROM (
    SELECT *, CASE WHEN id IN (SELECT id FROM jobs_gold) THEN 'updated' ELSE 'inserted' END AS action FROM batch
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM jobs_gold WHERE id NOT IN (SELECT id FROM batch)
)
