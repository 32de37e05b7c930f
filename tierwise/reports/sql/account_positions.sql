WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY realm_code, day_id ORDER BY score_overall DESC) AS place,
           cume_dist() OVER (PARTITION BY realm_code, day_id ORDER BY score_overall) AS share,
           list_min([cut FOR cut IN cuts IF cut > score_overall]) AS next_cut
    FROM ${standings} WHERE score_overall IS NOT NULL
), aiming AS (
    SELECT *, len([cut FOR cut IN cuts IF cut <= next_cut]) AS next_level FROM placed
)
SELECT spa_key, realm_code, day_id, score_overall, a.priority_class, place AS position,
       share AS share_at_or_below, t.priority_class AS next_class,
       next_cut - score_overall AS score_gap
FROM aiming a LEFT JOIN tier_rules t ON t.cs_class = next_level
