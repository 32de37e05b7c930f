-- The accepted line that applies to each account, realm and day.
SELECT * FROM ${feed_load}
QUALIFY row_number() OVER (
    PARTITION BY spa_key, realm_code, day_id ORDER BY received_at DESC, line_id DESC) = 1
