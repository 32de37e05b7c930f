WITH both_sides AS (
    SELECT 'snapshot' AS side, spa_key, realm_code, day_id,
           COLUMNS('^days_since_|_[0-9]+d|_total')::DOUBLE
    FROM ${last_loaded:account_profiles} WHERE day_id = DATE '2017-10-01'
    UNION ALL BY NAME
    SELECT 'logs' AS side, * FROM ${profiles_from_logs}
), long AS (
    SELECT * FROM both_sides
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^days_since_|_[0-9]+d|_total')))
), compared AS (
    SELECT realm_code, day_id, measure, CASE WHEN isfinite(s.value)
        THEN s.value - coalesce(l.value, if(starts_with(measure, 'days_since_'), -1, 0))
        END AS excess
    FROM (FROM long WHERE side = 'snapshot') s
    LEFT JOIN (FROM long WHERE side = 'logs') l USING (spa_key, realm_code, day_id, measure)
)
SELECT realm_code, day_id, measure,
       count(*) FILTER (WHERE abs(excess) < 0.005) AS equal_accounts,
       count(*) FILTER (WHERE excess >= 0.005) AS higher_accounts,
       count(*) FILTER (WHERE excess <= -0.005) AS lower_accounts,
       count(*) - count(excess) AS unknown_accounts, avg(excess) AS mean_excess
FROM compared GROUP BY realm_code, day_id, measure
