SELECT realm_code, day_id, metric, edges, len(edges)::INT AS top_bin,
       (len(fixed_edges) + len(cut_pcts) - top_bin)::INT AS lost_edges,
       if(points_rule = 'linear', (top_bin - bin_shift) / divisor, 2 / top_bin) AS top_points
FROM ${profile_edges} WHERE points_rule != 'off'
