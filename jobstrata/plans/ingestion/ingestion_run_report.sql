WITH summarised AS (
    SELECT r.run_id, r.started_at, r.search_title, r.countries,
           count(DISTINCT s.country)::INTEGER AS search_count,
           (count(DISTINCT s.country) FILTER (s.outcome = 'capped'))::INTEGER AS capped_searches,
           coalesce(bool_and(s.outcome IN ('complete', 'capped')), true) AS succeeded,
           coalesce(sum(s.job_count), 0)::BIGINT AS jobs_found,
           row_number() OVER (PARTITION BY r.search_title, r.countries ORDER BY r.started_at, r.run_id) AS run_no
    FROM poll_runs r
    LEFT JOIN (SELECT * FROM {{listed_countries}} JOIN {{rest_paged_scan}} USING (run_id, country)) s USING (run_id)
    GROUP BY r.run_id, r.started_at, r.search_title, r.countries
)
SELECT run_id, search_count, capped_searches, succeeded,
       CASE WHEN succeeded THEN jobs_found ELSE 0 END AS jobs_published,
       max(started_at) FILTER (succeeded) OVER schedule AS last_success_at,
       run_no - coalesce(max(run_no) FILTER (succeeded) OVER schedule, 0) AS failure_streak
FROM summarised
WINDOW schedule AS (PARTITION BY search_title, countries ORDER BY run_no)
