SELECT realm_code, day_id, priority_class, scored_rows, cuts[cs_class] AS cut_score,
       coalesce(cuts[cs_class] = cuts[cs_class + 1], false) AS unreachable
FROM ${score_cuts:ranking}, tier_rules
