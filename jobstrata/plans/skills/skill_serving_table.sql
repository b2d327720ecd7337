SELECT delivery_id, ingested_at, country, id, title, location, published, application_url, has_remote,
       salary_min, salary_max, salary_currency, company.name AS company_name, COLUMNS('^requires_')
FROM {{flagged_deliveries}}
