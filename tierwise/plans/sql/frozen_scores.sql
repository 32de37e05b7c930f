-- All given profiles, with or without a realm, scored by the edges of the fitting day.
SELECT p.*, s.* EXCLUDE (row_no, realm_code, day_id), f.cuts, f.cuts IS NOT NULL AS fitted
FROM (FROM ${numbered:input} UNION ALL BY NAME FROM ${input} WHERE realm_code IS NULL) p
LEFT JOIN ${scores:points:with_frozen_edges:ruled_values:numbered:input} s ON s.row_no = p.row_no
LEFT JOIN ${frozen_tier_cuts} f ON f.realm_code = p.realm_code
