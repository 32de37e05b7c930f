WITH by_metric AS (
    SELECT row_no, map_from_entries(list((metric, bin))) AS bins,
           map_from_entries(list((metric, points))) AS points
    FROM ${profile_points} GROUP BY row_no
)
SELECT record_id, spa_key, realm_code, day_id, day_id::VARCHAR AS dt, avg_session_time_in_mins_7d,
       titles_played_7d_cnt::DOUBLE AS titles_played_7d_cnt,
       titles_played_30d_cnt::DOUBLE AS titles_played_30d_cnt,
       num_referrals_total::DOUBLE AS num_referrals_total,
       tickets_7d::DOUBLE AS tickets_7d,
       bins['days_since_last_purchase'] AS days_since_last_purchase_bin,
       points['days_since_last_purchase'] AS days_since_last_purchase_points,
       bins['purchased_1d_amt'] AS purchased_1d_amt_bin,
       points['purchased_1d_amt'] AS purchased_1d_amt_points,
       bins['purchased_7d_amt'] AS purchased_7d_amt_bin,
       points['purchased_7d_amt'] AS purchased_7d_amt_points,
       bins['purchased_30d_amt'] AS purchased_30d_amt_bin,
       points['purchased_30d_amt'] AS purchased_30d_amt_points,
       bins['purchased_total_amt'] AS purchased_total_amt_bin,
       points['purchased_total_amt'] AS purchased_total_amt_points,
       bins['days_since_last_login'] AS days_since_last_login_bin,
       points['days_since_last_login'] AS days_since_last_login_points,
       bins['sessions_7d_cnt'] AS sessions_7d_cnt_bin,
       points['sessions_7d_cnt'] AS sessions_7d_cnt_points,
       bins['battles_7d_cnt'] AS battles_7d_cnt_bin,
       points['battles_7d_cnt'] AS battles_7d_cnt_points,
       bins['titles_played_7d_cnt'] AS titles_played_7d_cnt_bin,
       points['titles_played_7d_cnt'] AS titles_played_7d_cnt_points,
       bins['sessions_30d_cnt'] AS sessions_30d_cnt_bin,
       points['sessions_30d_cnt'] AS sessions_30d_cnt_points,
       bins['avg_session_time_in_mins_30d'] AS avg_session_time_in_mins_30d_bin,
       points['avg_session_time_in_mins_30d'] AS avg_session_time_in_mins_30d_points,
       bins['titles_played_30d_cnt'] AS titles_played_30d_cnt_bin,
       points['titles_played_30d_cnt'] AS titles_played_30d_cnt_points,
       bins['battles_30d_cnt'] AS battles_30d_cnt_bin,
       points['battles_30d_cnt'] AS battles_30d_cnt_points,
       bins['post_total_cnt'] AS post_total_cnt_bin,
       points['post_total_cnt'] AS post_total_cnt_points,
       bins['num_referrals_total'] AS num_referrals_total_bin,
       points['num_referrals_total'] AS num_referrals_total_points,
       bins['prop_of_mplayer_sessions_30d'] AS prop_of_mplayer_sessions_30d_bin,
       points['prop_of_mplayer_sessions_30d'] AS prop_of_mplayer_sessions_30d_points,
       bins['mplayer_battles_7d_cnt'] AS mplayer_battles_7d_cnt_bin,
       points['mplayer_battles_7d_cnt'] AS mplayer_battles_7d_cnt_points,
       bins['tickets_7d'] AS tickets_7d_bin,
       points['tickets_7d'] AS tickets_7d_points,
       bins['days_since_last_cs_interaction'] AS days_since_last_cs_interaction_bin,
       points['days_since_last_cs_interaction'] AS days_since_last_cs_interaction_points,
       bins['num_of_cs_inter_total'] AS num_of_cs_inter_total_bin,
       points['num_of_cs_inter_total'] AS num_of_cs_inter_total_points,
       bins['rate_of_cs_inter_30d'] AS rate_of_cs_inter_30d_bin,
       points['rate_of_cs_inter_30d'] AS rate_of_cs_inter_30d_points,
       score_monetization, score_play, score_social, score_cs, score_overall,
       cs_class, priority_class
FROM ${ranking} JOIN by_metric USING (row_no)
