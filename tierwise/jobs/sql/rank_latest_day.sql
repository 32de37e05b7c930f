SELECT record_id, spa_key, realm_code, day_id, COLUMNS('^score_'), cs_class, priority_class
FROM ${ranking} WHERE day_id = (SELECT max(day_id) FROM account_profiles)
