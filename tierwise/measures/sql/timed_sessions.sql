-- Each session once, with its whole seconds if it has a valid end.
SELECT DISTINCT *, CASE WHEN ended_at >= started_at
    THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 END AS seconds
FROM game_sessions
