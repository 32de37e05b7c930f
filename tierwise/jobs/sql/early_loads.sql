-- The profiles that were loaded in time for the first publication.
SELECT * FROM account_profiles WHERE loaded_at < TIMESTAMP '2017-10-02'
