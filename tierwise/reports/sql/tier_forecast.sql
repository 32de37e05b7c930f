WITH RECURSIVE moves AS (
    SELECT realm_code, from_class, to_class, coalesce(sum(account_count), 0) AS moved
    FROM (SELECT DISTINCT realm_code, a.priority_class AS from_class, b.priority_class AS to_class
          FROM ${tier_transitions}, ${class_levels} a, ${class_levels} b)
    LEFT JOIN ${tier_transitions} USING (realm_code, from_class, to_class)
    GROUP BY realm_code, from_class, to_class
), one_day AS (
    SELECT *, coalesce(moved / nullif(sum(moved) OVER (PARTITION BY realm_code, from_class), 0),
                       (from_class = to_class)::DOUBLE) AS chance
    FROM moves
), ahead AS (
    SELECT realm_code, from_class, 1 AS days_ahead, to_class, chance FROM one_day
    UNION ALL
    SELECT a.realm_code, a.from_class, days_ahead + 1, o.to_class, sum(a.chance * o.chance)
    FROM ahead a JOIN one_day o ON o.realm_code = a.realm_code AND o.from_class = a.to_class
    WHERE days_ahead < 30
    GROUP BY a.realm_code, a.from_class, days_ahead, o.to_class
)
SELECT * FROM ahead
