SELECT realm_code, day_id, metric, unnest(cut_pcts) AS cut_pct, len(positives) AS positive_rows,
       unnest([positives[(pct * len(positives) + 99) // 100] FOR pct IN cut_pcts]) AS cut_value
FROM ${profile_edges}
