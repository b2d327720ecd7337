-- One row per core skill, with whether the enclosing row's `text` holds it as a whole word.
SELECT skill, list_contains(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+'), lower(skill)) AS is_asked
FROM unnest(['Python', 'SQL', 'Java', 'Spark', 'AWS']) AS core(skill)
