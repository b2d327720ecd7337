SELECT file_name, line_no, doc::VARCHAR AS payload
FROM {{dump_records}}
WHERE json_type(doc) = 'OBJECT'
