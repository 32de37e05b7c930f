WITH runs AS (
    SELECT *, max(day_id) OVER (PARTITION BY realm_code) AS realm_end,
           day_id - (row_number() OVER (
               PARTITION BY spa_key, realm_code, priority_class ORDER BY day_id))::INT AS run
    FROM ${standings}
)
SELECT spa_key, realm_code, min(day_id) AS valid_from, max(day_id) AS valid_to, priority_class,
       count(*)::INT AS day_count, max(score_overall) AS max_score,
       max(day_id) = realm_end AS is_current
FROM runs GROUP BY spa_key, realm_code, priority_class, run, realm_end
