WITH terms AS (
    SELECT DISTINCT translate(t.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, skill
    FROM skill_terms t
    WHERE t.term <> ''
), texts AS (
    SELECT id, translate(job_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM jobs_gold
), hits AS (
    -- The characters on either side of every occurrence of a term.
    SELECT id, skill, term, unnest([right(parts[i], 1) || left(parts[i + 1], 1)
           FOR i IN range(1, len(parts))]) AS around
    FROM (SELECT id, skill, term, string_split(text, term) AS parts FROM texts JOIN terms ON contains(text, term))
)
SELECT id, skill, count(DISTINCT term) AS term_count
FROM hits
WHERE NOT regexp_matches(around, '[\p{L}\p{Nd}_]')
GROUP BY id, skill
