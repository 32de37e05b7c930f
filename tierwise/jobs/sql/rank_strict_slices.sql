WITH slices AS (
    SELECT realm_code, day_id, cuts, count(*) AS input_rows FROM ${ranking} GROUP BY ALL
), nans AS (
    SELECT realm_code, day_id, bool_or(isnan(raw) AND points_rule != 'off') AS has_nan
    FROM ${profile_values} GROUP BY ALL
)
SELECT realm_code, day_id,
       CASE WHEN has_nan THEN 'nan_metric' WHEN cuts IS NULL THEN 'no_scores'
            WHEN list_unique(cuts) < len(cuts) THEN 'equal_cuts' ELSE 'published' END AS status,
       input_rows, CASE WHEN status = 'published' THEN input_rows ELSE 0 END AS published_rows
FROM slices JOIN nans USING (realm_code, day_id)
