-- The five scores of every profile, from its points.
SELECT * FROM ${with_overall:group_scores:input}
