-- uses: latest_forecasts
SELECT node_level, method, horizon, count(*) AS n_rows, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wape,
       sum(forecast - actual) / nullif(sum(abs(actual)), 0) AS bias
FROM latest_forecasts
WHERE forecast - actual IS NOT NULL
GROUP BY ALL
