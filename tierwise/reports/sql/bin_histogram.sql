SELECT realm_code, day_id, metric, coalesce(bin, -1)::INT AS bin, count(*) AS row_count,
       min(value) AS min_value, max(value) AS max_value, points
FROM ${profile_points} WHERE points_rule != 'off' GROUP BY ALL
