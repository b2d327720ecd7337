SELECT partition_id, msg_offset, job_id, title, len(skills)::INTEGER AS skill_count,
       CASE WHEN skills IS NOT NULL
            THEN coalesce(array_to_string([coalesce(s, '') FOR s IN skills], '|'), '') END AS skill_list
FROM {{parsed_skill_events}}
