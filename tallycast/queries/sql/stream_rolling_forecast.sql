-- uses: current_observations
WITH targets AS (
  SELECT *, date_diff('month', period, max(period) OVER (PARTITION BY series_id)) AS age
  FROM current_observations WHERE feature = 'Sell-Thru'
)
SELECT series_id, origin, horizon, (origin + to_months(horizon))::DATE AS period, forecast
FROM (
  SELECT series_id, max(period) AS origin, unnest(range(1, 13))::INT AS horizon,
         coalesce(sum(value) FILTER (age < 3), 0) / least(3, max(age) + 1) AS forecast
  FROM targets GROUP BY series_id
)
