WITH records AS (
    SELECT DISTINCT record_id, spa_key, realm_code, day_id, loaded_at, priority_class, score_overall
    FROM ${classes:frozen_scores:later_profiles} WHERE score_overall IS NOT NULL
), fresh AS (
    SELECT * FROM records
    QUALIFY day_id = max(day_id) OVER (
        PARTITION BY spa_key, realm_code ORDER BY loaded_at, record_id)
)
SELECT record_id, spa_key, realm_code, day_id, loaded_at,
       lag(priority_class) OVER (PARTITION BY spa_key, realm_code ORDER BY loaded_at, record_id)
           AS old_class,
       priority_class AS new_class, score_overall
FROM fresh QUALIFY old_class != new_class
