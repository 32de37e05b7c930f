-- Standings with what their account did in the seven days after.
WITH deeds AS (
    SELECT spa_key, realm_code, paid_at::DATE AS done_on, amount, 0 AS sessions, 0 AS tickets
    FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL
    SELECT spa_key, realm_code, started_at::DATE, 0, 1, 0
    FROM (SELECT DISTINCT * FROM game_sessions)
    UNION ALL
    SELECT spa_key, realm_code, opened_at::DATE, 0, 0, 1
    FROM (SELECT DISTINCT * FROM support_tickets)
), totals AS (
    SELECT row_no, coalesce(sum(amount), 0) AS net_spend,
           coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS gross_spend,
           coalesce(sum(sessions), 0) AS sessions, coalesce(sum(tickets), 0) AS tickets
    FROM ${standings} s LEFT JOIN deeds d
      ON d.spa_key = s.spa_key AND d.realm_code = s.realm_code AND done_on - day_id BETWEEN 1 AND 7
    GROUP BY row_no
)
SELECT * FROM ${standings} JOIN totals USING (row_no)
