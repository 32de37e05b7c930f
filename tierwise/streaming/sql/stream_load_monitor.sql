WITH gappy AS (
    SELECT DISTINCT row_no AS gappy_row FROM ${profile_values} JOIN score_weights ON term = metric
    WHERE value IS NULL AND points_rule != 'off'
)
SELECT realm_code, date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count,
       count(DISTINCT record_id) AS record_count,
       count(*) FILTER (WHERE loaded_at::DATE > day_id + 1) AS late_rows,
       count(gappy_row) AS gap_rows, max(day_id) AS newest_day
FROM ${numbered:account_profiles} LEFT JOIN gappy ON gappy_row = row_no GROUP BY ALL
