SELECT spa_key, realm_code, day_id, arg_max(record_id, (loaded_at, record_id)) AS record_id,
       max(loaded_at) AS loaded_at, count(DISTINCT record_id) AS versions, count(*) AS deliveries
FROM account_profiles WHERE realm_code IS NOT NULL
GROUP BY spa_key, realm_code, day_id
