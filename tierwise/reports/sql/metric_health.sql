SELECT realm_code, day_id, metric,
       count(*) FILTER (WHERE raw IS NULL) AS null_rows,
       count(*) FILTER (WHERE isnan(raw)) AS nan_rows,
       count(*) FILTER (WHERE value = -1) AS never_rows,
       count(*) FILTER (WHERE value < 0 AND value != -1) AS negative_rows,
       count(*) FILTER (WHERE value = 0) AS zero_rows,
       count(*) FILTER (WHERE value > 0) AS positive_rows,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       count(DISTINCT value) FILTER (WHERE value > 0) AS distinct_positive
FROM ${profile_values} GROUP BY realm_code, day_id, metric
