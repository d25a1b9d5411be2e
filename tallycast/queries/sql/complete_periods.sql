-- uses: select_preferred_method
WITH forecasts AS (
  SELECT concat_ws('||', product, line, region) AS id, horizon, period, forecast
  FROM select_preferred_method WHERE node_level IS NOT NULL
)
SELECT horizon, period, count(*) AS n_nodes, count(forecast) AS n_forecast,
       n_nodes = n_forecast AS is_complete, min(id) FILTER (forecast IS NULL) AS first_missing
FROM (SELECT DISTINCT horizon, period FROM forecasts)
JOIN (SELECT DISTINCT horizon, id FROM forecasts) USING (horizon)
LEFT JOIN forecasts USING (horizon, period, id)
GROUP BY horizon, period
