SELECT id, title AS job_title, location AS location_name, published AS created_date, description AS job_description
FROM {{dump_records}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
