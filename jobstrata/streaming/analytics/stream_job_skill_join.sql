SELECT j.id, j.first_seen, count(e.job_id) AS event_count,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(e.clean_skills)))), '|'), '') AS skill_list
FROM (SELECT id, min(arrived_at) AS first_seen FROM {{parsed_jobs}} WHERE id IS NOT NULL GROUP BY id) j
LEFT JOIN {{parsed_skill_events}} e
  ON e.job_id = j.id AND e.arrived_at BETWEEN j.first_seen - INTERVAL 24 HOURS AND j.first_seen + INTERVAL 24 HOURS
GROUP BY j.id, j.first_seen
