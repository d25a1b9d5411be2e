-- uses: cells_in_target_span
WITH spans AS (
  SELECT series_id, first_period, last_period,
         date_diff('month', first_period, last_period) + 1 AS months,
         count(DISTINCT feature) AS features, coalesce(fsum(value), 0) AS total
  FROM cells_in_target_span GROUP BY ALL
)
SELECT series_id, first_period, last_period,
       coalesce(months, 0)::INT AS n_months, coalesce(features, 0)::INT AS n_features,
       CASE WHEN first_period IS NULL THEN 'no_target'
            WHEN months * features = 1 THEN 'singleton'
            WHEN abs(total) <= 1e-6 THEN 'zero_sum' ELSE 'kept' END AS verdict
FROM (SELECT DISTINCT series_id FROM current_observations) LEFT JOIN spans USING (series_id)
