WITH held AS (SELECT *, count(*) OVER (PARTITION BY skill) AS jobs FROM {{job_skills}})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_jobs, a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM held) / (a.jobs * b.jobs) AS lift
FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.jobs, b.jobs
