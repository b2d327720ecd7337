SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN NOT regexp_matches(raw, '\S') THEN 'blank'
            WHEN NOT json_valid(raw) THEN 'not_json'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT json_exists(doc, '$.id') THEN 'id_absent'
            ELSE 'id_null' END AS cause,
       count(*) AS message_count, count(DISTINCT payload) AS distinct_payloads,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM {{parsed_jobs}}
WHERE id IS NULL
GROUP BY arrival_date, cause
