SELECT spa_key, realm_code, day_id, COLUMNS('^score_'), cs_class, priority_class
FROM ${ranked:touched_profiles}
