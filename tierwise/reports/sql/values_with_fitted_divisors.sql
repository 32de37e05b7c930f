-- The stored profiles' values and edges, with divisors that follow the number of edges.
SELECT * REPLACE (if(len(cut_pcts) > 0, len(edges), divisor) AS divisor)
FROM ${with_own_edges:ruled_values:numbered:account_profiles}
