-- The accepted lines that bring a profile.
SELECT * FROM ${feed_load} WHERE op = 'U'
