-- uses: select_preferred_method
WITH sums AS (
  SELECT coalesce(b.product, 'Total') AS product, coalesce(b.line, 'Total') AS line,
         coalesce(b.region, 'Total') AS region, period, horizon,
         fsum(forecast) AS bottom_up, count(forecast) AS members
  FROM select_preferred_method b
  WHERE node_level = 4
  GROUP BY period, horizon, GROUPING SETS ((), (b.product), (b.product, b.line), (b.region))
)
SELECT product, line, region, node_level, period, horizon, forecast, bottom_up,
       coalesce(members, 0) AS n_members,
       abs(forecast - bottom_up) <= 0.01 + 0.01 * abs(forecast) AS is_coherent
FROM select_preferred_method LEFT JOIN sums USING (product, line, region, period, horizon)
WHERE node_level < 4
