-- The stored profiles' values and edges, with the recency rule for the days since a login.
SELECT * REPLACE (if(metric = 'days_since_last_login', 'recency', points_rule) AS points_rule)
FROM ${with_own_edges:ruled_values:numbered:account_profiles}
