SELECT realm_code, day_id, count(*) AS row_count, count(score_overall) AS scored_rows,
       sum(score_overall) AS score_sum,
       count(*) FILTER (WHERE priority_class = 'Diamond') AS diamond_rows,
       CASE WHEN day_id <= DATE '2017-09-27' THEN 1 ELSE 2 END AS finished_in_run
FROM ${ranking}
WHERE day_id BETWEEN DATE '2017-09-25' AND DATE '2017-10-02'
GROUP BY realm_code, day_id
