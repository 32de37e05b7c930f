-- The stored profiles' values, each raised to the next edge; null in the top bin.
SELECT * REPLACE (list_min([e FOR e IN edges IF e > value]) AS value)
FROM ${with_own_edges:ruled_values:numbered:account_profiles}
