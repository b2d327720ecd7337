SELECT coalesce(sum(records), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS duplicates_removed
FROM (SELECT count(*) AS records FROM {{dump_records}} GROUP BY id)
