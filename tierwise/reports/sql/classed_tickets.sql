-- Each ticket once, with its account's last standing from before the day of opening.
SELECT t.*, s.day_id AS tier_day, s.score_overall,
       coalesce(s.priority_class, 'No Status') AS priority_class
FROM support_tickets t LEFT JOIN ${standings} s
  ON s.spa_key = t.spa_key AND s.realm_code = t.realm_code AND s.day_id < t.opened_at::DATE
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY s.day_id DESC) = 1
