-- The instant that the enclosing row's `published` text spells, or null.
SELECT try_cast(CASE
    WHEN regexp_full_match(t, '\d{4}') THEN t || '-01-01T00:00:00Z'
    WHEN regexp_full_match(t, '\d{4}-\d\d') THEN t || '-01T00:00:00Z'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN t || 'T00:00:00Z'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?') THEN t || 'Z'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN t
END AS TIMESTAMPTZ)
FROM (SELECT regexp_replace(published, '^\s+|\s+$', '', 'g') AS t)
