-- uses: select_preferred_method
WITH cells AS (
  SELECT product, horizon, period, region, fsum(forecast) AS forecast
  FROM select_preferred_method WHERE node_level = 4 GROUP BY ALL
)
SELECT *
FROM (
  SELECT *, unnest((SELECT list(DISTINCT region) FROM cells)) AS region
  FROM (SELECT DISTINCT product, horizon, period FROM cells)
)
LEFT JOIN cells USING (product, horizon, period, region)
