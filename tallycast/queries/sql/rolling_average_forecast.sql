-- uses: panel_targets
WITH origins AS (
  SELECT series_id, period AS origin,
         avg(value) OVER (PARTITION BY series_id ORDER BY period ROWS 2 PRECEDING) AS forecast
  FROM panel_targets
), ahead AS (
  SELECT *, (origin + to_months(horizon))::DATE AS period
  FROM (SELECT *, unnest(range(1, 13))::INT AS horizon FROM origins)
)
SELECT series_id, origin, horizon, period, value AS actual, forecast
FROM ahead LEFT JOIN panel_targets USING (series_id, period)
