WITH span AS (
    SELECT generate_series(min(day_id), max(day_id), INTERVAL 1 DAY)
    FROM account_profiles WHERE realm_code IS NOT NULL
), calendar AS (
    SELECT *, unnest((FROM span))::DATE AS day_id FROM ${latest_snapshot_day}
)
SELECT realm_code, day_id, count(record_id) AS row_count, count(DISTINCT spa_key) AS account_count,
       count(*) FILTER (WHERE loaded_at::DATE > day_id + 1) AS late_rows,
       max(loaded_at) AS last_loaded_at, day_id = newest_day AS is_newest
FROM calendar LEFT JOIN account_profiles USING (realm_code, day_id)
GROUP BY realm_code, day_id, newest_day
