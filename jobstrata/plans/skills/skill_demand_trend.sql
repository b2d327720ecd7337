WITH weeks AS (
    SELECT date_trunc('week', first_seen AT TIME ZONE 'UTC')::DATE AS week_start, skill, count(*) AS job_count,
           count(*) FILTER (is_asked) AS skill_jobs, skill_jobs / job_count AS skill_share
    FROM {{latest_texts}}, {{skill_verdicts}}
    GROUP BY week_start, skill
)
SELECT w.*, p.skill_share AS previous_share
FROM weeks w LEFT JOIN weeks p ON p.skill = w.skill AND p.week_start = w.week_start - 7
