SELECT spa_key, realm_code, day_id, old_class, priority_class AS held_class, new_class,
       old_score, score_overall AS held_score, new_score,
       CASE priority_class WHEN new_class THEN 'behaviour' WHEN old_class THEN 'cuts'
            ELSE 'both' END AS cause
FROM ${classes:held_scores}
