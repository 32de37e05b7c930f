-- One spending profile per trade customer, with its region as the realm.
WITH counted AS (
    SELECT o_custkey, DATE '2001-08-02' - o_orderdate::DATE AS age,
           o_totalprice::VARCHAR::DECIMAL(28, 2) AS amount
    FROM orders WHERE isfinite(o_totalprice) AND o_orderdate::DATE < DATE '2001-08-02'
)
SELECT c_custkey AS row_no, r_name AS realm_code, DATE '2001-08-02' AS day_id,
       coalesce(min(age) FILTER (WHERE age <= 365), -1)::INT AS days_since_last_purchase,
       coalesce(sum(amount) FILTER (WHERE age <= 1), 0) AS purchased_1d_amt,
       coalesce(sum(amount) FILTER (WHERE age <= 7), 0) AS purchased_7d_amt,
       coalesce(sum(amount) FILTER (WHERE age <= 30), 0) AS purchased_30d_amt,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS purchased_total_amt
FROM customer
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
LEFT JOIN counted ON o_custkey = c_custkey
GROUP BY c_custkey, r_name
