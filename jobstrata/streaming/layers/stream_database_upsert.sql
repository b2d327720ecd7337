SELECT * FROM {{stream_gold_upsert}}
