WITH chains AS (
    SELECT realm_code, day_id, record_id,
           unnest(['spend', 'sessions', 'battles', 'titles']) AS check_name,
           unnest([[purchased_1d_amt, purchased_7d_amt, purchased_30d_amt, purchased_total_amt],
                   [sessions_7d_cnt, sessions_30d_cnt],
                   [mplayer_battles_7d_cnt, battles_7d_cnt, battles_30d_cnt],
                   [titles_played_7d_cnt, titles_played_30d_cnt]]) AS chain
    FROM account_profiles WHERE realm_code IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN len([i FOR i IN range(1, len(chain)) IF chain[i] > chain[i + 1]]) > 0
                   THEN 'failed'
                   WHEN list_count(chain) < len(chain) THEN 'unknown' ELSE 'passed' END AS verdict
    FROM chains
)
SELECT realm_code, day_id, check_name,
       count(*) FILTER (WHERE verdict = 'passed') AS passed_rows,
       count(*) FILTER (WHERE verdict = 'failed') AS failed_rows,
       count(*) FILTER (WHERE verdict = 'unknown') AS unknown_rows,
       min(record_id) FILTER (WHERE verdict = 'failed') AS example_record
FROM judged GROUP BY realm_code, day_id, check_name
