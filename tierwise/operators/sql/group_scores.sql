-- One row per profile and group score: points times weights, added in term order.
SELECT row_no, realm_code, day_id, score_name,
       list_reduce(list(points * weight ORDER BY term_no), lambda a, b: a + b) AS score
FROM ${input} JOIN score_weights ON term = metric
GROUP BY row_no, realm_code, day_id, score_name
