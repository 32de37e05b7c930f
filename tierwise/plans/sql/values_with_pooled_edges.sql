-- The stored profiles' values as one realm per day, each with the edges that its own rule asks for.
WITH pools AS (
    SELECT day_id, metric, list_sort(flatten(list(positives))) AS pool
    FROM ${profile_edges} WHERE points_rule != 'off' GROUP BY day_id, metric
), pooled AS (
    SELECT realm_code, day_id, metric,
           fixed_edges || [pool[(pct * len(pool) + 99) // 100] FOR pct IN cut_pcts] AS candidates
    FROM ${profile_edges} LEFT JOIN pools USING (day_id, metric)
)
SELECT v.* REPLACE ('all' AS realm_code),
       list_distinct([e FOR e IN candidates IF isfinite(e)]) AS edges
FROM ${profile_values} v
JOIN pooled p ON p.realm_code = v.realm_code AND p.day_id = v.day_id AND p.metric = v.metric
