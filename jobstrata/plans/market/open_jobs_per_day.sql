WITH spans AS {{listing_spans}}
SELECT report_date, count(*) FILTER (first_date = report_date) AS new_jobs,
       count(*) FILTER (last_date = report_date) AS last_seen_jobs,
       count(first_date) AS open_jobs, avg(report_date - first_date) AS mean_age_days
FROM (SELECT unnest(generate_series(min(first_date), max(last_date), INTERVAL 1 DAY))::DATE AS report_date FROM spans)
LEFT JOIN spans ON report_date BETWEEN first_date AND last_date
GROUP BY report_date
