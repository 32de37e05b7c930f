-- The stored profiles' metrics with their rules.
SELECT * FROM ${ruled_values:numbered:account_profiles}
