-- The stored profiles' bins and points.
SELECT * FROM ${points:with_own_edges:ruled_values:numbered:account_profiles}
