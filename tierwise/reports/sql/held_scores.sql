-- Standings that changed class since the day before, scored and cut as on that day.
SELECT b.spa_key, b.realm_code, b.day_id, a.priority_class AS old_class,
       b.priority_class AS new_class, a.score_overall AS old_score, b.score_overall AS new_score,
       h.score_overall, a.cuts
FROM ${standings} a
JOIN ${standings} b
  ON b.spa_key = a.spa_key AND b.realm_code = a.realm_code AND b.day_id = a.day_id + 1
JOIN ${scores:points:values_with_held_edges} h ON h.row_no = b.row_no
WHERE a.cs_class != b.cs_class
