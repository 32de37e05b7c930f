-- Group scores side by side, with the overall score.
SELECT row_no, realm_code, day_id,
       max(score) FILTER (WHERE term = 'score_monetization') AS score_monetization,
       max(score) FILTER (WHERE term = 'score_play') AS score_play,
       max(score) FILTER (WHERE term = 'score_social') AS score_social,
       max(score) FILTER (WHERE term = 'score_cs') AS score_cs,
       list_reduce(list(score * weight ORDER BY term_no), lambda a, b: a + b) AS score_overall
FROM ${input} g JOIN score_weights w ON w.term = g.score_name
GROUP BY row_no, realm_code, day_id
