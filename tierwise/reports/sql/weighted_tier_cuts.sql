WITH loads AS (
    SELECT realm_code, day_id, score_overall,
           unnest(['tickets_7d', 'purchased_30d_amt']) AS basis,
           unnest([tickets_7d, purchased_30d_amt]) AS weight
    FROM ${ranking}
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY realm_code, day_id, basis) AS total,
           sum(weight) OVER (PARTITION BY realm_code, day_id, basis ORDER BY score_overall)
               AS so_far
    FROM loads WHERE score_overall IS NOT NULL AND weight > 0
)
SELECT realm_code, day_id, basis, priority_class,
       coalesce(max(total), 0)::DECIMAL(28, 2) AS total_weight,
       min(score_overall) FILTER (WHERE so_far * 100 >= total * cut_pct) AS cut_score
FROM (SELECT DISTINCT realm_code, day_id, basis, priority_class, cut_pct FROM loads, tier_rules)
LEFT JOIN running USING (realm_code, day_id, basis)
GROUP BY realm_code, day_id, basis, priority_class
