-- Profiles with their scores, their slice's tier cuts and their class.
SELECT p.*, c.* EXCLUDE (row_no, realm_code, day_id), coalesce(c.cs_class, 0)::INT AS level
FROM ${numbered:input} p
JOIN ${classes:with_own_cuts:scores:points:with_own_edges:ruled_values:numbered:input} c
  ON c.row_no = p.row_no
