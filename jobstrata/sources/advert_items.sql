-- Every element of the older feed's JSON files that hold a whole list.
SELECT file_name, item_no, doc
FROM (SELECT file_name, CASE WHEN json_valid(file_text) THEN json(file_text) END AS content FROM legacy_files),
     unnest(content -> '$[*]') WITH ORDINALITY AS items(doc, item_no)
WHERE ends_with(file_name, '.json') AND json_type(content) = 'ARRAY'
