WITH totals AS (
    SELECT spa_key, realm_code, day_id, COLUMNS('_total')::DECIMAL(18, 2)
    FROM ${last_loaded:account_profiles}
)
SELECT spa_key, realm_code, day_id, metric, lag(day_id) OVER in_time AS previous_day,
       lag(new_value) OVER in_time AS previous_value, new_value
FROM totals UNPIVOT (new_value FOR metric IN (COLUMNS('_total')))
WINDOW in_time AS (PARTITION BY spa_key, realm_code, metric ORDER BY day_id)
QUALIFY new_value < previous_value
