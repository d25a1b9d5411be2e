SELECT series_id, month AS period, feature, amount AS value, loaded_at
FROM (
  SELECT *, date_trunc('month', period)::DATE AS month, if(isfinite(value), value, NULL) AS amount
  FROM observations
  WHERE domain = 'devices' AND series_id IS NOT NULL AND period IS NOT NULL AND feature IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY series_id, month, feature ORDER BY loaded_at DESC, amount DESC NULLS LAST) = 1
