-- One record per non-blank line of the JSON dumps.
SELECT l.*, job.*
FROM (
    SELECT file_name, line_no, CASE WHEN json_valid(line_text) THEN json(line_text) END AS doc
    FROM dump_lines
    WHERE ends_with(file_name, '.json') AND regexp_matches(line_text, '\S')
) l, {{job_fields}} job
