-- Ruled values with the edges of their own slice.
SELECT v.*, e.edges FROM ${input} v JOIN ${edges:input} e USING (realm_code, day_id, metric)
