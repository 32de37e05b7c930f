WITH bases AS (
    SELECT realm_code, metric, day_id AS base_day, edges FROM ${profile_edges}
    WHERE points_rule != 'off' QUALIFY day_id = min(day_id) OVER (PARTITION BY realm_code)
), binned AS (
    SELECT realm_code, day_id, metric, base_day, len(edges) AS top_bin,
           list(if(value IS NULL, -1, len([e FOR e IN edges IF e <= value]))) AS bins
    FROM ${profile_values} JOIN bases USING (realm_code, metric)
    GROUP BY realm_code, day_id, metric, base_day, len(edges)
), shares AS (
    SELECT realm_code, day_id, metric, base_day, cell,
           (len([b FOR b IN bins IF b = cell]) + 0.5)::DOUBLE / (len(bins) + 0.5 * (top_bin + 2))
               AS share
    FROM (SELECT *, unnest(range(-1, top_bin + 1)) AS cell FROM binned)
)
SELECT realm_code, a.day_id, metric, base_day,
       sum((a.share - b.share) * ln(a.share / b.share)) AS drift
FROM shares a JOIN shares b USING (realm_code, metric, base_day, cell)
WHERE a.day_id > base_day AND b.day_id = base_day
GROUP BY ALL
