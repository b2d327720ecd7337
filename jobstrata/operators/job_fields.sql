-- The job schema's fields of the enclosing row's JSON value `doc`.
SELECT doc ->> '$.id' AS id,
       doc ->> '$.title' AS title,
       doc ->> '$.location' AS location,
       doc ->> '$.published' AS published,
       doc ->> '$.description' AS description,
       doc ->> '$.application_url' AS application_url,
       CASE WHEN json_type(doc, '$.has_remote') = 'BOOLEAN' THEN (doc ->> '$.has_remote') = 'true' END AS has_remote,
       try_cast((doc -> '$.salary_min')::VARCHAR AS DOUBLE) AS salary_min,
       try_cast((doc -> '$.salary_max')::VARCHAR AS DOUBLE) AS salary_max,
       doc ->> '$.salary_currency' AS salary_currency,
       doc ->> '$.company.name' AS company_name
