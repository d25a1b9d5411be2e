-- uses: hierarchy_nodes
SELECT node_id, node_level, bottom_id,
       node_id IN (SELECT series_id FROM hierarchy_nodes) AS is_reported,
       count(*) OVER (PARTITION BY node_id) AS n_members
FROM (
  SELECT series_id AS bottom_id, unnest([0, 1, 2, 3, 4]) AS node_level,
         unnest(['Total||Total||Total', product || '||Total||Total',
                 product || '||' || line || '||Total', 'Total||Total||' || region,
                 series_id]) AS node_id
  FROM hierarchy_nodes n WHERE n.node_level = 4
)
