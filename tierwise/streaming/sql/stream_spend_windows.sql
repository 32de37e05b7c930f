SELECT spa_key, realm_code, paid_at::DATE + age::INT AS day_id, count(*) AS purchase_count,
       sum(if(age = 0, amount, 0))::DECIMAL(28, 2) AS purchased_1d_amt,
       sum(amount)::DECIMAL(28, 2) AS purchased_7d_amt
FROM (SELECT DISTINCT * FROM purchases WHERE amount IS NOT NULL), range(7) ages(age)
GROUP BY ALL
