WITH RECURSIVE days AS (
    SELECT spa_key, realm_code, day_id, priority_class, level,
           row_number() OVER (PARTITION BY spa_key, realm_code ORDER BY day_id) AS day_no
    FROM ${standings}
), served AS (
    SELECT *, level AS served_level, 0 AS low_streak FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.*, if(d.level >= served_level OR low_streak = 2, d.level, served_level),
           if(d.level >= served_level OR low_streak = 2, 0, low_streak + 1)
    FROM served s JOIN days d
      ON d.spa_key = s.spa_key AND d.realm_code = s.realm_code AND d.day_no = s.day_no + 1
)
SELECT spa_key, realm_code, day_id, s.priority_class, c.priority_class AS served_class, low_streak
FROM served s JOIN ${class_levels} c ON c.level = served_level
