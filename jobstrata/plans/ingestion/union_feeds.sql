SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place, page_no, item_no) AS feed_no,
       country, doc ->> '$.id' AS job_id
FROM {{found_jobs}}
