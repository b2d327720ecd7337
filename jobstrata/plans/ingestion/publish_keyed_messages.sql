SELECT delivery_id, id AS msg_key,
       row_number() OVER (PARTITION BY id ORDER BY ingested_at, delivery_id) AS key_seq,
       to_json(struct_pack(id, title, location, published, description, application_url, has_remote,
                           salary_min, salary_max, salary_currency, company))::VARCHAR AS payload
FROM (SELECT DISTINCT * FROM silver_jobs)
