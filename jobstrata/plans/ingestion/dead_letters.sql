SELECT partition_id, msg_offset, to_json(struct_pack(raw, error))::VARCHAR AS payload
FROM {{serve_dead_letters}}
