SELECT record_id, spa_key, realm_code, day_id, score_overall, priority_class, first_class,
       max(loaded_at) OVER (PARTITION BY realm_code, day_id) >= TIMESTAMP '2017-10-02'
           AS republished
FROM ${ranking}
LEFT JOIN (SELECT DISTINCT record_id, priority_class AS first_class FROM ${ranked:early_loads})
    USING (record_id)
