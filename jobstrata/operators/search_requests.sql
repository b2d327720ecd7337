-- One row per request that a search makes, with its answer.
WITH RECURSIVE answers AS (
    SELECT run_id, country, page_cursor, doc,
           CASE WHEN status >= 400 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR json_type(doc, '$.data') <> 'ARRAY' THEN 'bad_page'
                ELSE 'page' END AS result
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS doc,
               row_number() OVER (PARTITION BY run_id, country, page_cursor ORDER BY requested_at, response_id)
                   AS attempt
        FROM api_responses
    )
    WHERE attempt <= 5 AND status NOT IN (429, 500, 502, 503, 504)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, country, page_cursor)
), walk AS (
    SELECT DISTINCT run_id, country, max_pages, 0 AS page_no, 'page' AS result, NULL::JSON AS doc,
           NULL::VARCHAR AS next_page
    FROM {{listed_countries}}
    UNION ALL
    SELECT w.run_id, w.country, w.max_pages, w.page_no + 1, coalesce(a.result, 'no_answer'), a.doc,
           nullif(a.doc ->> '$.pagination.next_page', '')
    FROM walk w
    LEFT JOIN answers a
      ON a.run_id = w.run_id AND a.country = upper(w.country) AND a.page_cursor IS NOT DISTINCT FROM w.next_page
    WHERE w.result = 'page' AND w.page_no < w.max_pages AND (w.page_no = 0 OR w.next_page IS NOT NULL)
)
SELECT * FROM walk WHERE page_no > 0
