SELECT spa_key, day_id, (count(*) OVER that_day)::INT AS realm_count, s.realm_code AS best_realm,
       priority_class AS best_class, score_overall AS best_score, a.realm_code AS home_realm,
       max(priority_class) FILTER (WHERE s.realm_code = a.realm_code) OVER that_day AS home_class
FROM ${standings} s LEFT JOIN accounts a USING (spa_key)
WINDOW that_day AS (PARTITION BY spa_key, day_id)
QUALIFY row_number() OVER (
    that_day ORDER BY level DESC, score_overall DESC NULLS LAST, s.realm_code) = 1
