SELECT realm_code, priority_class, hour_start,
       count(*) FILTER (WHERE opened_at <= hour_start AND coalesce(closed_at > hour_start, true))
           AS open_tickets,
       count(*) FILTER (WHERE date_trunc('hour', opened_at) = hour_start) AS new_tickets
FROM ${classed_tickets},
     range(TIMESTAMP '2017-09-24', TIMESTAMP '2017-10-06', INTERVAL 1 HOUR) hours(hour_start)
GROUP BY realm_code, priority_class, hour_start
