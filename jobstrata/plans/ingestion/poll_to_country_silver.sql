SELECT id, row_number() OVER (PARTITION BY id ORDER BY started_at, run_id, place, page_no, item_no) AS delivery_no,
       country, (started_at AT TIME ZONE 'UTC')::DATE AS ingestion_date, started_at AS ingested_at,
       title, location, company_name
FROM {{found_jobs}}, {{job_fields}}
WHERE id IS NOT NULL
