WITH stored AS (
    SELECT spa_key, realm_code, day_id, COLUMNS('^days_since_|_[0-9]+d|_total')::DOUBLE
    FROM ${last_loaded:account_profiles}
), upserts AS (
    SELECT * EXCLUDE (line_id, op, bad_values, received_at) FROM ${last_feed_lines} WHERE op = 'U'
)
SELECT *, 'kept' AS origin
FROM stored ANTI JOIN ${last_feed_lines} USING (spa_key, realm_code, day_id)
UNION ALL
SELECT *, 'updated' FROM upserts SEMI JOIN stored USING (spa_key, realm_code, day_id)
UNION ALL
SELECT *, 'inserted' FROM upserts ANTI JOIN stored USING (spa_key, realm_code, day_id)
