-- The last copy of each advert.
SELECT doc ->> '$.id' AS id, doc
FROM {{advert_items}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, item_no DESC) = 1
