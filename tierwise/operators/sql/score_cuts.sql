-- Per slice of some scored rows: the number of scores and the tier cuts, null without scores.
WITH sorted AS (
    SELECT realm_code, day_id, count(score_overall) AS scored_rows,
           list_sort(list(score_overall) FILTER (WHERE score_overall IS NOT NULL)) AS scores,
           (SELECT list(cut_pct ORDER BY cs_class) FROM tier_rules) AS pcts
    FROM ${input}
    GROUP BY realm_code, day_id
)
SELECT realm_code, day_id, scored_rows,
       CASE WHEN scored_rows > 0
            THEN [scores[(pct * scored_rows + 99) // 100] FOR pct IN pcts] END AS cuts
FROM sorted
