-- uses: prediction_intervals
WITH latest AS (
  SELECT product, line, region, horizon, coverage, method, arg_max_null(width, period) AS width
  FROM prediction_intervals GROUP BY ALL
), side_by_side AS (
  SELECT product, line, region, horizon, coverage,
         map_from_entries(list((method, width))) AS widths, min(width) AS narrowest
  FROM latest GROUP BY ALL
)
SELECT product, line, region, horizon, coverage, method, widths[method] AS width,
       coalesce(width = narrowest, false) AS is_narrowest
FROM (SELECT *, unnest((SELECT list(DISTINCT method) FROM latest)) AS method FROM side_by_side)
