-- Ruled values with their realm's edges of the fitting day.
SELECT v.*, e.edges
FROM ${input} v
JOIN ${frozen_tier_cuts} f ON f.realm_code = v.realm_code
JOIN ${profile_edges} e
  ON e.realm_code = f.realm_code AND e.day_id = f.day_id AND e.metric = v.metric
