SELECT *, greatest(coalesce(end_offset - next_offset, 0), 0) AS offset_lag
FROM (
    SELECT c.*, (
        SELECT max(m.msg_offset) + 1 FROM job_messages m
        WHERE m.partition_id = c.partition_id AND m.arrived_at <= c.committed_at
    ) AS end_offset
    FROM (SELECT sink, partition_id, committed_at, max(next_offset) AS next_offset FROM sink_commits GROUP BY ALL) c
)
