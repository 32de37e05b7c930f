SELECT record_id, spa_key, realm_code, day_id, score_overall, cs_class, priority_class
FROM ${ranking}
