-- uses: select_preferred_method, crossed_levels
WITH sums AS (
  SELECT if(by_product, b.product, 'Total') AS product, if(by_line, b.line, 'Total') AS line,
         if(by_region, b.region, 'Total') AS region, period, horizon,
         fsum(forecast) AS bottom_up, count(forecast) AS members
  FROM select_preferred_method b, crossed_levels
  WHERE node_level = 4
  GROUP BY ALL
)
SELECT level_name, product, line, region, period, horizon, forecast, bottom_up,
       coalesce(members, 0) AS n_members,
       abs(forecast - bottom_up) <= 0.01 + 0.01 * abs(forecast) AS is_coherent
FROM select_preferred_method
JOIN crossed_levels ON by_product = (product != 'Total') AND by_line = (line != 'Total')
                   AND by_region = (region != 'Total')
LEFT JOIN sums USING (product, line, region, period, horizon)
