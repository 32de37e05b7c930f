-- Scored rows with the tier cuts of their own slice.
SELECT s.*, c.cuts FROM ${input} s JOIN ${score_cuts:input} c USING (realm_code, day_id)
