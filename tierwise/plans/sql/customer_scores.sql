-- The customers' monetization score, as the score on which their tiers are cut.
SELECT row_no, realm_code, day_id, score AS score_overall
FROM ${group_scores:points:with_own_edges:ruled_values:customer_spending}
