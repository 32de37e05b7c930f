WITH waiting AS (
    SELECT t.*, coalesce(s.priority_class, 'No Status') AS priority_class,
           coalesce(s.level, 0) AS level
    FROM support_tickets t LEFT JOIN ${standings} s
      ON s.spa_key = t.spa_key AND s.realm_code = t.realm_code AND s.day_id < DATE '2017-10-04'
    WHERE opened_at < TIMESTAMP '2017-10-04'
      AND (closed_at IS NULL OR closed_at > TIMESTAMP '2017-10-04')
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY s.day_id DESC) = 1
)
SELECT ticket_id, realm_code, spa_key, priority_class,
       (epoch_us(TIMESTAMP '2017-10-04') - epoch_us(opened_at)) // 1000000 AS waited_seconds,
       row_number() OVER (PARTITION BY realm_code ORDER BY level DESC, opened_at, ticket_id)
           AS position
FROM waiting
