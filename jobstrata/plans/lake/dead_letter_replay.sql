SELECT * EXCLUDE (piece), piece ->> '$.title' AS title, piece ->> '$.company.name' AS company_name
FROM {{recovered_jobs}}
