SELECT published_date, job_count,
       (sum(job_count) OVER (dates RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS last_7_days,
       (sum(job_count) OVER (dates RANGE INTERVAL 13 DAYS PRECEDING))::BIGINT - last_7_days AS previous_7_days,
       (last_7_days - previous_7_days) / nullif(previous_7_days, 0) AS growth,
       (sum(job_count) OVER dates)::BIGINT AS running_total
FROM (
    SELECT (published AT TIME ZONE 'UTC')::DATE AS published_date, count(*) AS job_count
    FROM jobs_gold
    WHERE published IS NOT NULL
    GROUP BY published_date
)
WINDOW dates AS (ORDER BY published_date)
