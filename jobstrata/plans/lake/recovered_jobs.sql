-- Each piece with a job id one level inside a dead message.
WITH opened AS (
    SELECT partition_id, msg_offset,
           CASE json_type(doc) WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'page'
                WHEN 'VARCHAR' THEN 'string' END AS wrapping,
           CASE WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]'
                WHEN json_type(doc, '$.data') = 'ARRAY' THEN doc -> '$.data[*]'
                WHEN json_type(doc) = 'VARCHAR' AND json_valid(doc ->> '$') THEN [json(doc ->> '$')] END AS pieces
    FROM {{parsed_jobs}}
    WHERE id IS NULL
)
SELECT partition_id, msg_offset, item_no::INTEGER AS item_no, wrapping, piece ->> '$.id' AS id, piece
FROM opened, unnest(pieces) WITH ORDINALITY AS items(piece, item_no)
WHERE id IS NOT NULL
