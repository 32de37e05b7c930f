WITH RECURSIVE upward(member, ancestor, path) AS (
    SELECT spa_key, spa_key, [spa_key] FROM accounts
    UNION ALL
    SELECT member, referrer_key, list_append(path, referrer_key)
    FROM upward JOIN accounts ON spa_key = ancestor
    WHERE NOT list_contains(path, referrer_key)
), spending AS (
    SELECT spa_key AS member, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM purchases) GROUP BY spa_key
)
SELECT ancestor AS spa_key, count(*) FILTER (WHERE len(path) = 2) AS direct_count,
       count(*) AS downline_count, max(len(path) - 1)::INT AS max_depth,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS downline_spend
FROM upward LEFT JOIN spending USING (member)
WHERE ancestor != member AND ancestor IN (SELECT spa_key FROM accounts)
GROUP BY ancestor
