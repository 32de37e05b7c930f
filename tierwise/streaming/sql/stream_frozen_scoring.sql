SELECT line_id, spa_key, realm_code, day_id, fitted, score_overall, cs_class, priority_class
FROM ${classes:frozen_scores:feed_upserts}
