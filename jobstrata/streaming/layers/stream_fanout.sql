WITH parsed AS {{parsed_jobs}}
SELECT 'bronze' AS layer, count(*) AS row_count, NULL::BIGINT AS id_count FROM {{bronze_sink}}
UNION ALL SELECT 'dead_letters', count(*), NULL FROM parsed WHERE id IS NULL
UNION ALL SELECT 'silver', count(id), count(DISTINCT id) FROM parsed
UNION ALL SELECT 'gold', count(DISTINCT id), count(DISTINCT id) FROM parsed WHERE title IS NOT NULL
