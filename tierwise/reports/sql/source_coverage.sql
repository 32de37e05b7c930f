WITH days AS (
    SELECT realm_code, metric, points_rule = 'off' AS is_off, day_id,
           count(*) AS size, count(value) AS known
    FROM ${profile_values} GROUP BY ALL
)
SELECT realm_code, metric, is_off, sum(known) / sum(size) AS known_share,
       count(*) FILTER (WHERE known < size / 2) AS thin_days,
       CASE WHEN is_off AND known_share >= 0.5 THEN 'turn_on'
            WHEN NOT is_off AND known_share < 0.5 THEN 'turn_off'
            WHEN NOT is_off AND thin_days > 0 THEN 'check_loads' END AS advice
FROM days GROUP BY realm_code, metric, is_off
