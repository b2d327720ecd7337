SELECT * EXCLUDE (partition_id, msg_offset) FROM {{valid_jobs}}
