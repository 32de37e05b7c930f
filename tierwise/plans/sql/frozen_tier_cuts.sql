-- The tier cuts of the realms that have scores on the fitting day.
SELECT DISTINCT realm_code, day_id, cuts FROM ${ranking}
WHERE day_id = DATE '2017-09-30' AND cuts IS NOT NULL
