-- uses: current_observations
SELECT c.series_id, c.period, c.feature,
       CASE WHEN correction_id IS NULL THEN c.value
            WHEN isfinite(new_value) THEN new_value END AS value,
       c.value AS old_value, correction_id
FROM current_observations c
LEFT JOIN value_corrections v ON v.feature = c.feature AND date_trunc('month', v.period) = c.period
QUALIFY row_number() OVER (
  PARTITION BY c.series_id, c.period, c.feature ORDER BY entered_at DESC, correction_id DESC) = 1
