-- uses: select_preferred_method
SELECT * EXCLUDE (spread),
       1 / coalesce(spread, min(spread) OVER (PARTITION BY horizon), 1) AS weight
FROM (
  SELECT product, line, region, node_level, horizon, count(actual - forecast) AS n_residuals,
         avg((actual - forecast) ** 2) AS mse,
         nullif(coalesce(mse, avg(forecast ** 2)), 0) AS spread
  FROM select_preferred_method
  WHERE node_level IS NOT NULL
  GROUP BY product, line, region, node_level, horizon
)
