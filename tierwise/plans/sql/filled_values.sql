-- The stored profiles' values with gaps filled, and where each filling came from.
WITH given AS (
    SELECT v.*, p.spa_key, p.loaded_at, p.record_id, value IS NULL AND points_rule != 'off' AS gap
    FROM ${profile_values} v JOIN ${numbered:account_profiles} p USING (row_no)
), earlier AS (
    SELECT g.row_no, g.metric, arg_max(h.value, (h.day_id, h.loaded_at, h.record_id)) AS earlier
    FROM given g JOIN given h USING (spa_key, realm_code, metric)
    WHERE g.gap AND h.value IS NOT NULL AND h.day_id < g.day_id
    GROUP BY g.row_no, g.metric
), medians AS (
    SELECT realm_code, day_id, metric, list_sort(list(value))[(count(*) + 1) // 2] AS middle
    FROM given WHERE value IS NOT NULL GROUP BY realm_code, day_id, metric
)
SELECT given.* REPLACE (coalesce(value, earlier, middle) AS value),
       CASE WHEN NOT gap THEN NULL WHEN earlier IS NOT NULL THEN 'history'
            WHEN middle IS NOT NULL THEN 'median' ELSE 'nothing' END AS filled_from
FROM given
LEFT JOIN earlier e USING (row_no, metric)
LEFT JOIN medians USING (realm_code, day_id, metric)
