WITH deeds AS (
    SELECT spa_key, realm_code, posted_at AS done_at, true AS is_post
    FROM (SELECT DISTINCT * FROM forum_posts) WHERE spa_key IS NOT NULL
    UNION ALL
    SELECT host.spa_key, host.realm_code, guest.registered_at, false
    FROM accounts guest JOIN accounts host ON host.spa_key = guest.referrer_key
    WHERE host.spa_key != guest.spa_key AND host.realm_code IS NOT NULL
)
SELECT spa_key, realm_code, day_id, count(*) FILTER (WHERE is_post) AS post_total_cnt,
       count(*) FILTER (WHERE NOT is_post) AS num_referrals_total
FROM deeds JOIN ${snapshot_days} ON done_at::DATE <= day_id
GROUP BY spa_key, realm_code, day_id
