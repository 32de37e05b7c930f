SELECT spa_key, realm_code, started_at::DATE AS day_id, count(*) AS session_count,
       coalesce(sum(battles), 0)::BIGINT AS battles,
       coalesce(sum(mplayer_battles), 0)::BIGINT AS mplayer_battles,
       coalesce(sum(seconds), 0)::BIGINT AS play_seconds
FROM ${timed_sessions} WHERE received_at <= started_at + INTERVAL 48 HOUR
GROUP BY spa_key, realm_code, started_at::DATE
