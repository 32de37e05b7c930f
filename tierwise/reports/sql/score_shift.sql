WITH scored AS (
    SELECT realm_code, day_id, score_overall FROM ${ranking} WHERE score_overall IS NOT NULL
), pairs AS (
    SELECT realm_code, day_id, lag(day_id) OVER in_time AS previous_day,
           count(*) AS scored_rows, lag(count(*)) OVER in_time AS previous_rows
    FROM scored GROUP BY realm_code, day_id
    WINDOW in_time AS (PARTITION BY realm_code ORDER BY day_id)
), gaps AS (
    SELECT p.*, sum((s.day_id = p.day_id)::INT) OVER rising / scored_rows
              - sum((s.day_id = previous_day)::INT) OVER rising / previous_rows AS gap
    FROM pairs p
    JOIN scored s ON s.realm_code = p.realm_code AND s.day_id IN (p.day_id, previous_day)
    WHERE previous_day IS NOT NULL
    WINDOW rising AS (PARTITION BY p.realm_code, p.day_id ORDER BY score_overall)
)
SELECT realm_code, day_id, previous_day, scored_rows, previous_rows, max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL
