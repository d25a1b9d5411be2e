-- uses: current_observations
WITH events AS (
  SELECT * FROM current_observations WHERE contains(feature, 'Launch')
), axis AS (
  SELECT series_id,
         unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
  FROM events GROUP BY series_id
)
SELECT series_id, feature, period, value
FROM axis
JOIN (SELECT DISTINCT series_id, feature FROM events) USING (series_id)
LEFT JOIN events USING (series_id, feature, period)
