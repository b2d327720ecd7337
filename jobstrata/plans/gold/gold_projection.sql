SELECT * EXCLUDE (ingested_at) FROM {{projected_deliveries}}
