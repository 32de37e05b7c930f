-- One day's profiles as the activity logs give them.
WITH joined AS (
    SELECT * FROM ${purchase_measures}
    FULL JOIN ${play_measures} USING (spa_key, realm_code, day_id)
    FULL JOIN ${social_measures} USING (spa_key, realm_code, day_id)
    FULL JOIN ${support_measures} USING (spa_key, realm_code, day_id)
)
SELECT spa_key, realm_code, day_id,
       coalesce(COLUMNS('^days_since_'), -1), coalesce(COLUMNS('_[0-9]+d|_total'), 0)
FROM joined WHERE day_id = DATE '2017-10-01'
