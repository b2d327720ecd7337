WITH RECURSIVE held AS (
    SELECT *, count(DISTINCT job_id) OVER () AS all_jobs FROM {{job_skills}}
), grown AS (
    SELECT job_id, all_jobs, [skill] AS skills
    FROM held
    QUALIFY count(*) OVER (PARTITION BY skill) >= greatest(5, all_jobs / 100)
    UNION ALL
    SELECT g.job_id, g.all_jobs, list_append(g.skills, h.skill)
    FROM grown g JOIN held h ON h.job_id = g.job_id AND h.skill > g.skills[-1]
    QUALIFY count(*) OVER (PARTITION BY g.skills, h.skill) >= greatest(5, g.all_jobs / 100)
)
SELECT array_to_string(skills, '|') AS bundle, len(skills)::INTEGER AS skill_count, count(*) AS job_count,
       count(*) / all_jobs AS support
FROM grown
GROUP BY skills, all_jobs
