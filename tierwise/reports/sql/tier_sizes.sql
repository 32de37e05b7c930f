SELECT realm_code, day_id, priority_class, count(row_no) AS row_count,
       count(row_no) - count(score_overall) AS unscored_rows,
       count(row_no) / sum(count(row_no)) OVER (PARTITION BY realm_code, day_id) AS row_share,
       coalesce(sum(purchased_30d_amt), 0)::DECIMAL(28, 2) AS spend_30d,
       coalesce(sum(tickets_7d), 0)::BIGINT AS tickets
FROM (SELECT DISTINCT realm_code, day_id, c.priority_class FROM ${ranking}, ${class_levels} c)
LEFT JOIN ${ranking} USING (realm_code, day_id, priority_class)
GROUP BY realm_code, day_id, priority_class
