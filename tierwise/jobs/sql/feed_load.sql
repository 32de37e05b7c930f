WITH fields AS (
    SELECT DISTINCT line_id, spa_key, received_at,
           [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS f
    FROM profile_feed
), accepted AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
               FOR t IN f[4:]] AS numbers
    FROM fields
    WHERE spa_key IS NOT NULL AND len(f) = 25 AND f[1] IN ('U', 'D') AND f[2] NOT IN ('', '\N')
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(f[3] AS DATE) >= DATE '0001-01-01'
)
SELECT line_id, spa_key, f[1] AS op, f[2] AS realm_code, try_cast(f[3] AS DATE) AS day_id,
       numbers[1] AS days_since_last_purchase,
       numbers[2] AS purchased_1d_amt,
       numbers[3] AS purchased_7d_amt,
       numbers[4] AS purchased_30d_amt,
       numbers[5] AS purchased_total_amt,
       numbers[6] AS days_since_last_login,
       numbers[7] AS avg_session_time_in_mins_7d,
       numbers[8] AS sessions_7d_cnt,
       numbers[9] AS battles_7d_cnt,
       numbers[10] AS titles_played_7d_cnt,
       numbers[11] AS sessions_30d_cnt,
       numbers[12] AS avg_session_time_in_mins_30d,
       numbers[13] AS titles_played_30d_cnt,
       numbers[14] AS battles_30d_cnt,
       numbers[15] AS post_total_cnt,
       numbers[16] AS num_referrals_total,
       numbers[17] AS prop_of_mplayer_sessions_30d,
       numbers[18] AS mplayer_battles_7d_cnt,
       numbers[19] AS tickets_7d,
       numbers[20] AS days_since_last_cs_interaction,
       numbers[21] AS num_of_cs_inter_total,
       numbers[22] AS rate_of_cs_inter_30d,
       (len([t FOR t IN f[4:] IF t NOT IN ('', '\N')]) - list_count(numbers))::INT AS bad_values,
       received_at
FROM accepted
