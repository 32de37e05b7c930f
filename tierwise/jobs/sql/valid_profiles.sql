-- The stored profiles that pass every check.
SELECT * FROM ${judged_profiles} WHERE reason IS NULL
