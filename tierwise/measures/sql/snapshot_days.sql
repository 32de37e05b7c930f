-- The days for which measures are built.
SELECT DATE '2017-09-24' + n::INT AS day_id FROM range(10) days(n)
