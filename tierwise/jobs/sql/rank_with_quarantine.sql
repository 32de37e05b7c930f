SELECT record_id, spa_key, realm_code, day_id, reason, score_overall, priority_class
FROM ${ranked:valid_profiles}
UNION ALL
SELECT record_id, spa_key, realm_code, day_id, reason, NULL, NULL
FROM ${judged_profiles} WHERE reason IS NOT NULL
