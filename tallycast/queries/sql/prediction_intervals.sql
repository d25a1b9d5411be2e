-- uses: latest_forecasts
WITH known AS (
  SELECT *, count(actual - forecast) OVER w AS n_errors,
         quantile_cont(abs(actual - forecast), [0.8, 0.95]) OVER w AS widths
  FROM latest_forecasts
  WINDOW w AS (PARTITION BY product, line, region, method, horizon ORDER BY period
               RANGE BETWEEN UNBOUNDED PRECEDING AND to_months(horizon) PRECEDING)
)
SELECT *, forecast - width AS lower_bound, forecast + width AS upper_bound
FROM (
  SELECT product, line, region, method, period, horizon, unnest([0.8, 0.95])::DOUBLE AS coverage,
         actual, forecast, unnest(if(n_errors >= 4, widths, [NULL, NULL])) AS width
  FROM known
)
