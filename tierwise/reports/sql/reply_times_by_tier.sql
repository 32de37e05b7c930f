WITH waits AS (
    SELECT realm_code, priority_class,
           (epoch_us(list_min([r FOR r IN reply_times IF r >= opened_at])) - epoch_us(opened_at))
               // 1000000 AS wait
    FROM ${classed_tickets}
)
SELECT realm_code, priority_class, count(*) AS ticket_count, count(wait) AS answered,
       avg(wait) AS mean_wait,
       list(wait ORDER BY wait NULLS LAST)[(50 * count(wait) + 99) // 100] AS median_wait,
       list(wait ORDER BY wait NULLS LAST)[(90 * count(wait) + 99) // 100] AS p90_wait
FROM waits GROUP BY realm_code, priority_class
