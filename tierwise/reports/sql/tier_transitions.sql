SELECT realm_code, b.day_id, a.priority_class AS from_class, b.priority_class AS to_class,
       count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY realm_code, b.day_id, a.priority_class)
           AS from_share
FROM ${standings} a JOIN ${standings} b USING (spa_key, realm_code)
WHERE b.day_id = a.day_id + 1
GROUP BY realm_code, b.day_id, a.priority_class, b.priority_class
