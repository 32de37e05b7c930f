-- The merged profiles of the slices that the feed names.
SELECT * FROM ${feed_merge} SEMI JOIN ${feed_load} USING (realm_code, day_id)
