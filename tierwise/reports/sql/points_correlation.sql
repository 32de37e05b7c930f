SELECT a.realm_code, a.metric AS metric_a, b.metric AS metric_b,
       count(a.points + b.points) AS pair_rows,
       CASE WHEN min(a.points + 0 * b.points) < max(a.points + 0 * b.points)
             AND min(b.points + 0 * a.points) < max(b.points + 0 * a.points)
            THEN corr(a.points, b.points) END AS correlation
FROM ${profile_points} a JOIN ${profile_points} b ON a.row_no = b.row_no AND a.metric < b.metric
GROUP BY a.realm_code, a.metric, b.metric
