-- uses: crossed_membership, hierarchy_violations
WITH implied AS (
  SELECT DISTINCT concat_ws('||', product, line, region) AS series_id FROM crossed_membership
), reported AS (
  SELECT series_id FROM hierarchy_nodes
  WHERE len(string_split(series_id, '||')) = 3 AND (line = 'Total' OR node_level = 2)
)
SELECT * FROM hierarchy_violations WHERE problem IN ('bad_key', 'shared_line', 'lookalike')
UNION ALL
SELECT series_id, 'unlisted_pattern' FROM hierarchy_nodes
WHERE len(string_split(series_id, '||')) = 3 AND product = 'Total' AND line != 'Total'
UNION ALL
SELECT series_id, 'no_members' FROM reported ANTI JOIN implied USING (series_id)
UNION ALL
SELECT series_id, 'missing_aggregate' FROM implied ANTI JOIN reported USING (series_id)
