SELECT partition_id, msg_offset, raw, id IS NOT NULL AS is_valid,
       * EXCLUDE (partition_id, msg_offset, arrived_at, payload, raw, doc)
FROM {{parsed_jobs}}
