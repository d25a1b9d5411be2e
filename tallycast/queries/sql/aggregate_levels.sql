-- uses: panel_targets, hierarchy_membership
SELECT pieces[1] AS product, pieces[2] AS line, pieces[3] AS region, node_level, period,
       total, n_members, value AS reported
FROM (
  SELECT node_id AS series_id, string_split(node_id, '||') AS pieces, node_level, period,
         fsum(value) AS total, count(*) AS n_members
  FROM panel_targets t JOIN hierarchy_membership ON t.series_id = bottom_id
  GROUP BY node_id, node_level, period
)
LEFT JOIN panel_targets USING (series_id, period)
