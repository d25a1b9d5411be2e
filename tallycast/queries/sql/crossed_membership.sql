-- uses: hierarchy_nodes, crossed_levels
SELECT level_name, if(by_product, n.product, 'Total') AS product,
       if(by_line, n.line, 'Total') AS line, if(by_region, n.region, 'Total') AS region,
       series_id AS bottom_id
FROM hierarchy_nodes n, crossed_levels
WHERE node_level = 4
