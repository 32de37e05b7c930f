-- The class of scored rows that have tier cuts.
WITH counted AS (
    SELECT *, CASE WHEN score_overall IS NOT NULL
                   THEN len([cut FOR cut IN cuts IF cut <= score_overall])::DOUBLE END AS cs_class
    FROM ${input}
)
SELECT c.*, coalesce(t.priority_class, 'No Status') AS priority_class
FROM counted c LEFT JOIN tier_rules t ON t.cs_class = c.cs_class
