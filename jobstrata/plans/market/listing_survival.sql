WITH weeks AS (
    SELECT date_trunc('week', first_date)::DATE AS cohort_week, last_date, max(last_date) OVER () AS table_end
    FROM {{listing_spans}}
)
SELECT cohort_week, later::INTEGER AS weeks_after, count(*) AS cohort_size,
       count(*) FILTER (last_date - cohort_week >= 7 * later) AS still_listed,
       still_listed / cohort_size AS listed_share
FROM (SELECT *, unnest(generate_series(0, (table_end - cohort_week) // 7)) AS later FROM weeks)
GROUP BY cohort_week, later
