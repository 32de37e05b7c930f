WITH placed AS (
    SELECT realm_code, day_id, score_name, score, gross_spend > 0 AS pays,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ${followed_standings} UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS('^score_')))
    WHERE day_id <= DATE '2017-09-28'
    WINDOW rising AS (PARTITION BY realm_code, day_id, score_name ORDER BY score NULLS LAST)
)
SELECT realm_code, day_id, score_name,
       count(score) FILTER (WHERE pays) AS payers,
       count(score) FILTER (WHERE NOT pays) AS non_payers,
       (sum(mid_rank) FILTER (WHERE pays AND score IS NOT NULL) - payers * (payers + 1) / 2)
           / nullif(payers * non_payers, 0) AS auc
FROM placed GROUP BY realm_code, day_id, score_name
