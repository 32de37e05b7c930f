-- Per slice and metric of some ruled values: the sorted positive values and the bin edges.
WITH sorted AS (
    SELECT realm_code, day_id, metric, fixed_edges, cut_pcts, points_rule, bin_shift, divisor,
           coalesce(list_sort(list(value) FILTER (WHERE value > 0)), []) AS positives
    FROM ${input}
    GROUP BY ALL
), cut AS (
    SELECT *, [positives[(pct * len(positives) + 99) // 100] FOR pct IN cut_pcts] AS cuts
    FROM sorted
)
SELECT *, list_sort(list_distinct([e FOR e IN fixed_edges || cuts IF isfinite(e)])) AS edges
FROM cut
