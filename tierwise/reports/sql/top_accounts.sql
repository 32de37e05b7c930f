SELECT realm_code, day_id, (row_number() OVER best_first)::INT AS position,
       spa_key, score_overall, priority_class
FROM ${standings} WHERE score_overall IS NOT NULL
WINDOW best_first AS (PARTITION BY realm_code, day_id ORDER BY score_overall DESC, spa_key)
QUALIFY row_number() OVER best_first <= 100
