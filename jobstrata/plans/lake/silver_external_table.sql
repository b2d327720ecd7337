SELECT * EXCLUDE (delivery_id, ingested_at, country) FROM {{silver_scan}}
