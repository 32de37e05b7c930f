SELECT realm_code, max(day_id) AS newest_day
FROM account_profiles WHERE realm_code IS NOT NULL GROUP BY realm_code
