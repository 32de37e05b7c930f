-- The ranking of the stored profiles.
SELECT * FROM ${ranked:account_profiles}
