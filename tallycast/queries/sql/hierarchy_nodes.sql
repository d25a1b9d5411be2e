-- uses: current_observations, level_patterns
SELECT series_id, pieces[1] AS product, pieces[2] AS line, pieces[3] AS region, node_level,
       row_number() OVER (ORDER BY node_level, product, line, region, series_id) AS position
FROM (SELECT DISTINCT series_id, string_split(series_id, '||') AS pieces FROM current_observations)
LEFT JOIN level_patterns ON summed = [piece = 'Total' FOR piece IN pieces]
