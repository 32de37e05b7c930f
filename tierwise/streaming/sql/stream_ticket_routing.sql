SELECT ticket_id, t.spa_key, t.realm_code, priority_class, count(amount) AS recent_purchases,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS recent_spend
FROM ${classed_tickets} t LEFT JOIN (SELECT DISTINCT * FROM purchases WHERE amount > 0) p
  ON p.spa_key = t.spa_key AND p.realm_code = t.realm_code
 AND paid_at BETWEEN opened_at - INTERVAL 24 HOUR AND opened_at
GROUP BY ticket_id, t.spa_key, t.realm_code, priority_class
