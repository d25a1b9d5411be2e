-- uses: hierarchy_membership
SELECT series_id,
       if(len(string_split(series_id, '||')) = 3, 'unlisted_pattern', 'bad_key') AS problem
FROM hierarchy_nodes WHERE node_level IS NULL
UNION ALL
SELECT series_id, 'no_members' FROM hierarchy_nodes
WHERE node_level < 4 AND series_id NOT IN (SELECT node_id FROM hierarchy_membership)
UNION ALL
SELECT DISTINCT node_id, 'missing_aggregate' FROM hierarchy_membership WHERE NOT is_reported
UNION ALL
SELECT series_id, 'shared_line' FROM hierarchy_nodes WHERE node_level IN (2, 4)
QUALIFY count(DISTINCT product) OVER (PARTITION BY line) > 1
UNION ALL
SELECT series_id, 'lookalike' FROM hierarchy_nodes
QUALIFY count(*) OVER (PARTITION BY translate(
  replace(series_id, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1
