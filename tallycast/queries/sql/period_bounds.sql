-- uses: latest_forecasts
SELECT product, line, region, horizon, count(DISTINCT method) AS n_methods,
       min(period) AS first_period, max(period) AS last_period,
       min(period) FILTER (method = 'ensembleCombo') AS first_ensemble_period
FROM latest_forecasts
GROUP BY product, line, region, horizon
