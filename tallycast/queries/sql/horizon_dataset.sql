-- uses: rolling_average_forecast, route_series
SELECT series_id, origin, horizon, period, strftime(period, '%Y-%m') AS string_index, actual,
       CASE WHEN period > last_period THEN 'future' WHEN period >= test_start THEN 'test'
            WHEN period >= validation_start THEN 'validation' ELSE 'train' END AS split
FROM rolling_average_forecast JOIN route_series USING (series_id)
WHERE n_months > 12
  AND n_months - date_diff('month', origin, last_period) >= least(12, n_months // 3)
