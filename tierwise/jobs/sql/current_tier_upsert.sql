SELECT spa_key, realm_code, min(day_id) AS first_day, max(day_id) AS last_day,
       last(score_overall ORDER BY day_id) AS score_overall,
       last(priority_class ORDER BY day_id) AS priority_class,
       last(priority_class ORDER BY level) AS best_class
FROM ${standings} GROUP BY spa_key, realm_code
