WITH lines AS (
    SELECT CASE WHEN json_valid(line_text) THEN json(line_text) END AS line
    FROM {{bronze_sink}}
    WHERE regexp_matches(line_text, '\S')
), records AS (
    SELECT unnest(CASE
        WHEN json_type(line) = 'ARRAY' AND len([t FOR t IN json_type(line, '$[*]') IF t <> 'OBJECT']) = 0
        THEN line -> '$[*]' ELSE [line] END) AS doc
    FROM lines
)
SELECT job.* FROM records, {{job_fields}} job
