SELECT response_id, item_no::INTEGER AS item_no, item ->> '$.id' AS job_id, coalesce(item::VARCHAR, 'null') AS payload
FROM (SELECT response_id, CASE WHEN json_valid(body) THEN json(body) END AS doc FROM api_responses WHERE status < 400),
     unnest(doc -> '$.data[*]') WITH ORDINALITY AS items(item, item_no)
WHERE json_type(doc, '$.data') = 'ARRAY'
