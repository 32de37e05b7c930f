-- Group scores in which the weight of absent terms is spread over the present ones.
WITH terms AS (
    SELECT *, points IS NOT NULL AND points_rule != 'off' AS present
    FROM ${profile_points} JOIN score_weights ON term = metric
), listed AS (
    SELECT row_no, realm_code, day_id, score_name, count(*) FILTER (WHERE NOT present) AS absent,
           list(points * weight ORDER BY term_no) FILTER (WHERE present) AS earned,
           list(weight ORDER BY term_no) FILTER (WHERE present) AS present_weights,
           list(weight ORDER BY term_no) AS all_weights
    FROM terms GROUP BY row_no, realm_code, day_id, score_name
)
SELECT row_no, realm_code, day_id, score_name, absent,
       list_reduce(earned, lambda a, b: a + b) * (list_reduce(all_weights, lambda a, b: a + b)
           / list_reduce(present_weights, lambda a, b: a + b)) AS score
FROM listed
