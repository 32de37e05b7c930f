-- The stored profiles' values with the edges of the day before.
SELECT v.*, e.edges
FROM ${profile_values} v JOIN ${profile_edges} e
  ON e.realm_code = v.realm_code AND e.metric = v.metric AND e.day_id = v.day_id - 1
