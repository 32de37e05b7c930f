SELECT realm_code, day_id, score_name, count(score) AS scored_rows,
       count(*) - count(score) AS null_rows, min(score) AS min_score,
       list(score ORDER BY score NULLS LAST)[(count(score) + 1) // 2] AS median_score,
       avg(score) AS mean_score, max(score) AS max_score
FROM ${ranking} UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS('^score_')))
GROUP BY realm_code, day_id, score_name
