SELECT run_id, country,
       coalesce(max(CASE WHEN result <> 'page' THEN result WHEN page_no > 0 AND next_page IS NULL THEN 'complete' END),
                'capped') AS outcome,
       (count(*) FILTER (result = 'page'))::INTEGER AS pages_read,
       coalesce(sum(json_array_length(doc, '$.data')) FILTER (result = 'page'), 0)::BIGINT AS job_count
FROM (SELECT DISTINCT run_id, country FROM {{listed_countries}})
LEFT JOIN {{search_requests}} USING (run_id, country)
GROUP BY run_id, country
