-- uses: level_patterns
SELECT product, line, region, node_level, period, horizon, method,
       max(CASE WHEN isinf(actual) THEN 0 WHEN NOT isnan(actual) THEN actual END) AS actual,
       max(forecast) FILTER (isfinite(forecast)) AS forecast,
       coalesce(max(is_best), 0) AS is_best
FROM (
  SELECT * FROM stored_forecasts WHERE coverage = 0.8
  QUALIFY start_time = max(start_time) OVER (PARTITION BY product, line, region)
)
LEFT JOIN level_patterns ON summed = [product = 'Total', line = 'Total', region = 'Total']
GROUP BY ALL
