SELECT row_no AS c_custkey, p.realm_code AS r_name, days_since_last_purchase, purchased_total_amt,
       score_overall AS score_monetization, cs_class, priority_class
FROM ${customer_spending} p JOIN ${classes:with_own_cuts:customer_scores} c USING (row_no)
