SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, country,
       count(*) AS attempts,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status BETWEEN 400 AND 499 AND status <> 429) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors,
       (no_answer + rate_limited + client_errors + server_errors) / attempts AS error_share,
       (list(elapsed_ms ORDER BY elapsed_ms NULLS LAST))[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM api_responses
GROUP BY request_date, country
