WITH mentioned AS (
    SELECT floor(if(epoch_seconds >= -62135078400 AND epoch_seconds < 253402300800, epoch_seconds, epoch(arrived_at))
                 / 86400) AS day_no,
           unnest(clean_skills) AS skill
    FROM {{parsed_skill_events}}
), counted AS (
    SELECT to_timestamp((day_no - back) * 86400) AS window_start, skill, count(*) AS mentions
    FROM (SELECT *, unnest(range(7)) AS back FROM mentioned)
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, skill)::INTEGER AS place,
       skill, mentions
FROM counted
QUALIFY place <= 10
