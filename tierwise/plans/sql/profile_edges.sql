-- The edges of the stored profiles' slices.
SELECT * FROM ${edges:ruled_values:numbered:account_profiles}
