WITH logged AS (
    SELECT least(paid_at, received_at) AS moment FROM purchases
    UNION ALL SELECT least(started_at, received_at) FROM game_sessions
    UNION ALL SELECT least(opened_at, received_at) FROM support_tickets
), cases AS (
    SELECT t.priority_class, spa_key,
           score_overall - cuts[t.cs_class] AS margin, margin > 0 AS above,
           unnest(['log_spend', 'log_sessions', 'log_tickets']) AS outcome,
           unnest([ln(1 + gross_spend), ln(1 + sessions), ln(1 + tickets)]) AS y
    FROM ${followed_standings} s JOIN tier_rules t ON s.cs_class IN (t.cs_class - 1, t.cs_class)
    WHERE day_id + 7 <= (SELECT max(moment)::DATE FROM logged)
), fitted AS (
    SELECT *, y - regr_intercept(y, margin) OVER side - margin * regr_slope(y, margin) OVER side
               AS residual,
           1 / count(*) OVER side - avg(margin) OVER side * (margin - avg(margin) OVER side)
               / regr_sxx(y, margin) OVER side AS leverage,
           CASE WHEN count(*) OVER side >= 5
                 AND max(margin) OVER side - min(margin) OVER side > 1e-9
                THEN regr_intercept(y, margin) OVER side END AS level
    FROM cases WHERE margin != 0 AND abs(margin) <= 0.05
    WINDOW side AS (PARTITION BY priority_class, outcome, above)
), accounts AS (
    SELECT priority_class, outcome,
           count(*) FILTER (WHERE NOT above) AS n_below, count(*) FILTER (WHERE above) AS n_above,
           max(level) FILTER (WHERE NOT above) AS lower, max(level) FILTER (WHERE above) AS upper,
           sum(if(above, 1, -1) * leverage * residual) AS pull
    FROM fitted GROUP BY priority_class, outcome, spa_key
)
SELECT priority_class, outcome, count(*) AS accounts,
       sum(n_below)::BIGINT AS cases_below, sum(n_above)::BIGINT AS cases_above,
       max(lower) AS level_below, max(upper) AS level_above,
       level_above - level_below AS effect,
       if(effect IS NULL, NULL, sqrt(sum(pull ** 2))) AS standard_error,
       effect - 1.96 * standard_error AS low_95, effect + 1.96 * standard_error AS high_95
FROM accounts GROUP BY priority_class, outcome
