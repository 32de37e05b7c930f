SELECT record_id, spa_key, realm_code, day_id, fitted, COLUMNS('^score_'), cs_class, priority_class
FROM ${classes:frozen_scores:later_profiles}
