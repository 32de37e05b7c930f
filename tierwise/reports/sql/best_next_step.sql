WITH steps AS (
    SELECT s.spa_key, s.realm_code, s.day_id, s.priority_class, metric, now.value AS metric_value,
           up.value AS needed_value,
           (up.points - now.points) * (own.weight * overall.weight) AS gain,
           s.score_overall, s.cuts[s.level + 1] AS next_cut
    FROM ${standings} s
    JOIN ${profile_points} now USING (row_no)
    JOIN ${points:values_one_bin_up} up USING (row_no, metric)
    JOIN score_weights own ON own.term = metric
    JOIN score_weights overall ON overall.term = own.score_name
    WHERE s.day_id = (SELECT max(day_id) FROM account_profiles) AND s.score_overall IS NOT NULL
)
SELECT spa_key, realm_code, day_id, priority_class, metric, metric_value, needed_value,
       gain AS score_gain, coalesce(score_overall + gain >= next_cut, false) AS lifts_tier
FROM steps WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY spa_key, realm_code ORDER BY gain DESC, metric) = 1
