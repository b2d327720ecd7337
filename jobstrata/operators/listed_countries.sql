-- One row per run and entry of its country list.
SELECT run_id, started_at, coalesce(max_pages, 5) AS max_pages, lower(trim(code, ' ')) AS country, place
FROM poll_runs, unnest(string_split(coalesce(countries, 'za'), ',')) WITH ORDINALITY AS codes(code, place)
WHERE trim(code, ' ') <> ''
