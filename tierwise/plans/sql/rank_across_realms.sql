SELECT r.record_id, r.spa_key, r.realm_code, r.day_id, g.score_overall AS global_score,
       g.priority_class AS global_class, r.priority_class AS realm_class
FROM ${ranking} r
JOIN ${classes:with_own_cuts:scores:points:values_with_pooled_edges} g USING (row_no)
