-- The last loaded row of every account, realm and day.
SELECT * FROM ${input}
WHERE realm_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY spa_key, realm_code, day_id ORDER BY loaded_at DESC, record_id DESC) = 1
