-- uses: select_preferred_method
SELECT region,
       row_number() OVER (
         PARTITION BY region ORDER BY abs_error DESC, product, line)::INT AS position,
       product, line, abs_error,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY region), 0) AS error_share
FROM (
  SELECT product, line, region, fsum(abs(actual - forecast)) AS abs_error
  FROM select_preferred_method
  WHERE node_level = 4 AND horizon = 1 AND actual - forecast IS NOT NULL
  GROUP BY ALL
)
QUALIFY position <= 10
