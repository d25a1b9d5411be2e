-- uses: series_screening
SELECT series_id, feature, period, coalesce(value, 0) AS value
FROM (
  SELECT series_id, feature,
         unnest(generate_series(first_period, last_period, INTERVAL 1 MONTH))::DATE AS period
  FROM series_screening
  JOIN (SELECT DISTINCT series_id, feature FROM cells_in_target_span) USING (series_id)
  WHERE verdict = 'kept'
)
LEFT JOIN cells_in_target_span USING (series_id, feature, period)
