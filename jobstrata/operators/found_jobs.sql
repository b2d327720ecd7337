-- Every element that a run without a failed request found.
WITH requests AS {{search_requests}}
SELECT run_id, started_at, country, place, page_no, item_no::INTEGER AS item_no, coalesce(item, 'null') AS doc
FROM (SELECT * FROM requests JOIN {{listed_countries}} USING (run_id, country)) r,
     unnest(r.doc -> '$.data[*]') WITH ORDINALITY AS items(item, item_no)
WHERE run_id NOT IN (SELECT run_id FROM requests WHERE result <> 'page')
