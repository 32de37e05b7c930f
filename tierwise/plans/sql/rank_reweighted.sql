SELECT p.record_id, p.spa_key, p.realm_code, p.day_id, missing_terms,
       score_monetization, score_play, score_social, score_cs, score_overall, priority_class
FROM ${numbered:account_profiles} p
JOIN ${classes:with_own_cuts:with_overall:reweighted_group_scores} c USING (row_no)
JOIN (SELECT row_no, sum(absent)::INT AS missing_terms
      FROM ${reweighted_group_scores} GROUP BY row_no) USING (row_no)
