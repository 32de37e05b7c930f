WITH gaps AS (
    SELECT row_no,
           (count(*) FILTER (WHERE filled_from = 'history'))::INT AS from_history,
           (count(*) FILTER (WHERE filled_from = 'median'))::INT AS from_median,
           (count(*) FILTER (WHERE filled_from = 'nothing'))::INT AS unfilled
    FROM ${filled_values} GROUP BY row_no
)
SELECT p.record_id, p.spa_key, p.realm_code, p.day_id, from_history, from_median, unfilled,
       score_overall, priority_class
FROM ${numbered:account_profiles} p
JOIN gaps USING (row_no)
JOIN ${classes:with_own_cuts:scores:points:with_own_edges:filled_values} c USING (row_no)
