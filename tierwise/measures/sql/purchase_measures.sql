WITH aged AS (
    SELECT *, day_id - paid_at::DATE AS age
    FROM (SELECT DISTINCT * FROM purchases) JOIN ${snapshot_days} ON paid_at::DATE <= day_id
    WHERE amount IS NOT NULL
)
SELECT spa_key, realm_code, day_id,
       coalesce(min(age) FILTER (WHERE amount > 0), -1)::INT AS days_since_last_purchase,
       sum(if(age < 1, amount, 0))::DECIMAL(28, 2) AS purchased_1d_amt,
       sum(if(age < 7, amount, 0))::DECIMAL(28, 2) AS purchased_7d_amt,
       sum(if(age < 30, amount, 0))::DECIMAL(28, 2) AS purchased_30d_amt,
       sum(amount)::DECIMAL(28, 2) AS purchased_total_amt
FROM aged GROUP BY spa_key, realm_code, day_id
