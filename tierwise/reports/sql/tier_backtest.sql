SELECT realm_code, priority_class, count(*) AS account_count,
       count(*) FILTER (WHERE gross_spend > 0) AS paying_accounts,
       count(*) FILTER (WHERE sessions > 0) AS active_accounts,
       sum(sessions)::BIGINT AS session_count, sum(net_spend)::DECIMAL(28, 2) AS net_spend
FROM ${followed_standings} WHERE day_id = DATE '2017-09-28' GROUP BY realm_code, priority_class
