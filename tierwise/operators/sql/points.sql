-- The bin and points of ruled values that have edges.
WITH binned AS (
    SELECT *, CASE WHEN points_rule != 'off' AND value IS NOT NULL
                   THEN len([e FOR e IN edges IF e <= value])::DOUBLE END AS bin
    FROM ${input}
)
SELECT row_no, realm_code, day_id, metric, points_rule, value, bin,
       CASE WHEN points_rule = 'off' THEN 0
            WHEN points_rule = 'linear' THEN (bin - bin_shift) / divisor
            WHEN bin = 1 THEN 0
            WHEN bin > 1 THEN 2 / bin END AS points
FROM binned
