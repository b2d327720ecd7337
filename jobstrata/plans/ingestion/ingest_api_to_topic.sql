SELECT run_id, country, page_no, item_no, doc ->> '$.id' AS job_id, doc::VARCHAR AS payload
FROM {{found_jobs}}
