WITH declared AS (
    SELECT job_id AS id, flatten(list(clean_skills)) AS listed
    FROM {{parsed_skill_events}}
    WHERE skills IS NOT NULL
    GROUP BY job_id
), compared AS (
    SELECT skill, is_asked, list_contains(listed, lower(skill)) AS is_declared
    FROM (SELECT * FROM {{latest_texts}} JOIN declared USING (id)), {{skill_verdicts}}
)
SELECT skill,
       count(*) FILTER (is_asked AND is_declared) AS in_both,
       count(*) FILTER (is_asked AND NOT is_declared) AS described_only,
       count(*) FILTER (NOT is_asked AND is_declared) AS declared_only,
       count(*) FILTER (NOT is_asked AND NOT is_declared) AS in_neither
FROM unnest(['Python', 'SQL', 'Java', 'Spark', 'AWS']) AS core(skill) LEFT JOIN compared USING (skill)
GROUP BY skill
