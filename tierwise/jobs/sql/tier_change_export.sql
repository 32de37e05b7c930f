WITH calendar AS (
    SELECT *, lead(day_id) OVER (PARTITION BY realm_code ORDER BY day_id) AS next_day
    FROM (SELECT DISTINCT realm_code, day_id FROM ${standings})
), earlier AS (
    SELECT spa_key, realm_code, next_day AS day_id, priority_class, level
    FROM ${standings} JOIN calendar USING (realm_code, day_id) WHERE next_day IS NOT NULL
)
SELECT spa_key, realm_code, day_id,
       CASE WHEN e.level IS NULL THEN 'new' WHEN s.level IS NULL THEN 'gone'
            WHEN s.level > e.level THEN 'up' ELSE 'down' END AS change_type,
       e.priority_class AS old_class, s.priority_class AS new_class
FROM ${standings} s FULL JOIN earlier e USING (spa_key, realm_code, day_id)
WHERE s.level IS DISTINCT FROM e.level
