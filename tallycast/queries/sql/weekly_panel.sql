WITH cells AS (
  SELECT series_id, feature, date_trunc('week', period)::DATE AS monday,
         if(isfinite(value), value, NULL) AS amount
  FROM weekly_observations
  WHERE domain = 'devices' AND series_id IS NOT NULL AND period IS NOT NULL
    AND NOT contains(feature, 'Launch')
  QUALIFY row_number() OVER (
    PARTITION BY series_id, feature, monday ORDER BY loaded_at DESC, amount DESC NULLS LAST) = 1
), spans AS (
  SELECT series_id, min(monday) AS first_week, max(monday) AS last_week
  FROM cells WHERE feature = 'Sell-Thru' GROUP BY ALL
), kept AS (
  SELECT series_id, first_week, last_week, unnest(list(DISTINCT feature)) AS feature
  FROM cells JOIN spans USING (series_id)
  WHERE monday BETWEEN first_week AND last_week
  GROUP BY series_id, first_week, last_week
  HAVING count(*) > 1 AND abs(fsum(amount)) > 1e-6
)
SELECT series_id, feature, monday AS period,
       row_number() OVER (PARTITION BY series_id, feature ORDER BY monday)::INT AS position,
       coalesce(amount, 0) AS value
FROM (
  SELECT *, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS monday FROM kept
)
LEFT JOIN cells USING (series_id, feature, monday)
