SELECT s.spa_key, s.realm_code, s.day_id, metric, own.score_name, value AS metric_value,
       bin::INT AS bin, points, points * own.weight * overall.weight AS contribution
FROM ${standings} s
JOIN ${profile_points} USING (row_no)
JOIN score_weights own ON own.term = metric
JOIN score_weights overall ON overall.term = own.score_name
WHERE s.day_id = (SELECT max(day_id) FROM account_profiles)
