WITH tickets AS (
    SELECT DISTINCT * FROM support_tickets WHERE spa_key IS NOT NULL
), contacts AS (
    SELECT spa_key, realm_code, opened_at, opened_at AS made_at, true AS opens FROM tickets
    UNION ALL
    SELECT spa_key, realm_code, opened_at, unnest(reply_times), false FROM tickets
), aged AS (
    SELECT *, day_id - made_at::DATE AS age
    FROM contacts JOIN ${snapshot_days} ON made_at::DATE <= day_id WHERE made_at >= opened_at
)
SELECT spa_key, realm_code, day_id, count(*) FILTER (WHERE opens AND age < 7) AS tickets_7d,
       min(age)::INT AS days_since_last_cs_interaction, count(*) AS num_of_cs_inter_total,
       count(DISTINCT age) FILTER (WHERE age < 30) / 30 AS rate_of_cs_inter_30d
FROM aged GROUP BY spa_key, realm_code, day_id
