-- One ranked row per account, realm and day.
SELECT * FROM ${last_loaded:ranking}
