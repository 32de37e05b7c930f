-- One row per numbered profile and metric, with the rule that applies in its realm.
WITH doubles AS (
    SELECT row_no, realm_code, day_id, COLUMNS('^days_since_|_[0-9]+d|_total')::DOUBLE FROM ${input}
), long AS (
    SELECT * FROM doubles
    UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (row_no, realm_code, day_id))))
)
SELECT v.*, CASE WHEN NOT isnan(raw) THEN raw END AS value,
       r.fixed_edges, r.cut_pcts, r.points_rule, r.bin_shift, r.divisor
FROM long v
LEFT JOIN metric_rules own ON own.metric = v.metric AND own.realm_code = v.realm_code
JOIN metric_rules r ON r.metric = v.metric AND r.realm_code = coalesce(own.realm_code, '*')
