WITH tried AS (
    SELECT 'fitted_divisors' AS scenario, row_no, priority_class AS new_class
    FROM ${classes:with_own_cuts:scores:points:values_with_fitted_divisors}
    UNION ALL
    SELECT 'login_recency', row_no, priority_class
    FROM ${classes:with_own_cuts:scores:points:values_with_login_recency}
)
SELECT scenario, realm_code, priority_class AS old_class, new_class, count(*) AS row_count
FROM tried JOIN ${ranking} USING (row_no) GROUP BY ALL
