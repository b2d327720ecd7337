-- One row per job and skill that any of its events lists.
SELECT DISTINCT job_id, unnest(clean_skills) AS skill
FROM {{parsed_skill_events}}
WHERE job_id IS NOT NULL
