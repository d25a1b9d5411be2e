-- uses: validation_errors
WITH scored AS (
  SELECT *, if(forecast IS NULL, NULL,
               avg(miss * miss) OVER (PARTITION BY product, line, region, method)) AS mse
  FROM validation_errors
)
SELECT product, line, region, period, horizon, count(mse)::INT AS n_methods,
       if(min(mse) = 0, avg(forecast) FILTER (mse = 0),
          sum(forecast / mse) / sum(1 / mse)) AS forecast
FROM scored
GROUP BY ALL
