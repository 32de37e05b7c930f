SELECT spa_key, realm_code, s.day_id, s.priority_class, max(t.day_id) AS last_top_day,
       arg_max(t.priority_class, t.day_id) AS last_top_class,
       s.days_since_last_login, s.purchased_total_amt
FROM ${standings} s JOIN ${standings} t USING (spa_key, realm_code)
WHERE s.days_since_last_login >= 3 AND s.day_id - t.day_id BETWEEN 1 AND 7
  AND t.priority_class IN ('Gold', 'Platinum', 'Diamond')
GROUP BY ALL
