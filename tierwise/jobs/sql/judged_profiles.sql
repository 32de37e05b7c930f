-- Every stored profile with the first reason to set it aside, or null.
WITH reasons AS (
    SELECT row_no, CASE
        WHEN bool_or(raw IS NULL) THEN 'missing'
        WHEN bool_or(NOT isfinite(raw)) THEN 'not_finite'
        WHEN bool_or(raw < CASE WHEN starts_with(metric, 'days_since_') THEN -1 ELSE 0 END
                     OR metric IN ('prop_of_mplayer_sessions_30d', 'rate_of_cs_inter_30d')
                        AND raw > 1)
            THEN 'out_of_range' END AS reason
    FROM ${profile_values} WHERE points_rule != 'off' GROUP BY row_no
)
SELECT * EXCLUDE (row_no) FROM ${numbered:account_profiles} JOIN reasons USING (row_no)
UNION ALL
SELECT *, 'no_realm' FROM account_profiles WHERE realm_code IS NULL
