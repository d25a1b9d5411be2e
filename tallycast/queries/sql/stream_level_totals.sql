-- uses: hierarchy_membership
SELECT split_part(node_id, '||', 1) AS product, split_part(node_id, '||', 2) AS line,
       split_part(node_id, '||', 3) AS region, node_level, period,
       coalesce(fsum(value), 0) AS total, count(value) AS n_series
FROM current_observations JOIN hierarchy_membership ON series_id = bottom_id
WHERE feature = 'Sell-Thru' AND node_level < 4
GROUP BY ALL
