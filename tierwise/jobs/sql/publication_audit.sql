SELECT realm_code, day_id, count(*) AS source_rows,
       count(*) FILTER (WHERE loaded_at < TIMESTAMP '2017-10-02') AS published_rows,
       CASE published_rows WHEN 0 THEN 'unpublished' WHEN source_rows THEN 'current'
            ELSE 'stale' END AS status
FROM account_profiles WHERE realm_code IS NOT NULL GROUP BY realm_code, day_id
