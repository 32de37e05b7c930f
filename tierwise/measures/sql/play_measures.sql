WITH aged AS (
    SELECT *, day_id - started_at::DATE AS age, nullif(lower(trim(title, ' ')), '') AS game
    FROM ${timed_sessions} JOIN ${snapshot_days} ON started_at::DATE <= day_id
)
SELECT spa_key, realm_code, day_id, min(age)::INT AS days_since_last_login,
       coalesce(sum(seconds) FILTER (WHERE age < 7)
           / (60 * count(seconds) FILTER (WHERE age < 7)), 0) AS avg_session_time_in_mins_7d,
       count(*) FILTER (WHERE age < 7) AS sessions_7d_cnt,
       coalesce(sum(battles) FILTER (WHERE age < 7), 0)::BIGINT AS battles_7d_cnt,
       count(DISTINCT game) FILTER (WHERE age < 7) AS titles_played_7d_cnt,
       count(*) FILTER (WHERE age < 30) AS sessions_30d_cnt,
       coalesce(sum(seconds) FILTER (WHERE age < 30)
           / (60 * count(seconds) FILTER (WHERE age < 30)), 0) AS avg_session_time_in_mins_30d,
       count(DISTINCT game) FILTER (WHERE age < 30) AS titles_played_30d_cnt,
       coalesce(sum(battles) FILTER (WHERE age < 30), 0)::BIGINT AS battles_30d_cnt,
       count(*) FILTER (WHERE age < 30 AND mplayer_battles > 0)
           / greatest(count(*) FILTER (WHERE age < 30), 1) AS prop_of_mplayer_sessions_30d,
       coalesce(sum(mplayer_battles) FILTER (WHERE age < 7), 0)::BIGINT AS mplayer_battles_7d_cnt
FROM aged GROUP BY spa_key, realm_code, day_id
