-- The stored profiles of the days after the fitting day.
SELECT * FROM account_profiles WHERE day_id > DATE '2017-09-30'
