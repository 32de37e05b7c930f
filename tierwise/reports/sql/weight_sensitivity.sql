WITH weights AS (
    SELECT t.term AS tried, factor, w.term, w.score_name, w.term_no,
           if(w.term = t.term, w.weight * factor, w.weight) AS weight
    FROM score_weights t, (VALUES (0), (2)) factors(factor), score_weights w
), per_group AS (
    SELECT row_no, realm_code, tried, factor, score_name AS term,
           list_reduce(list(points * weight ORDER BY term_no), lambda a, b: a + b) AS score
    FROM ${profile_points} JOIN weights ON weights.term = metric
    WHERE day_id = (SELECT max(day_id) FROM account_profiles)
    GROUP BY row_no, realm_code, tried, factor, score_name
), overall AS (
    SELECT row_no, realm_code, tried, factor,
           list_reduce(list(score * weight ORDER BY term_no), lambda a, b: a + b) AS score
    FROM per_group JOIN weights USING (tried, factor, term)
    GROUP BY row_no, realm_code, tried, factor
), new_cuts AS (
    SELECT realm_code, tried, factor,
           list(score ORDER BY score NULLS LAST)[(cut_pct * count(score) + 99) // 100] AS cut
    FROM overall, tier_rules GROUP BY realm_code, tried, factor, cut_pct
), classed AS (
    SELECT row_no, tried, factor, count(*) FILTER (WHERE cut <= score) AS new_class
    FROM overall JOIN new_cuts USING (realm_code, tried, factor) GROUP BY row_no, tried, factor
)
SELECT realm_code, tried AS term, factor,
       count(*) FILTER (WHERE new_class > cs_class) AS moved_up,
       count(*) FILTER (WHERE new_class < cs_class) AS moved_down,
       count(*) FILTER (WHERE new_class = cs_class) AS unchanged
FROM classed JOIN ${ranking} USING (row_no) GROUP BY realm_code, tried, factor
