-- uses: prediction_intervals, select_preferred_method, current_observations
SELECT product, line, region, i.period, value, forecast, lower_bound, upper_bound,
       if(value < lower_bound, 'below', 'above') AS side
FROM prediction_intervals i
JOIN (
  SELECT DISTINCT product, line, region, method FROM select_preferred_method
  WHERE node_level IS NOT NULL
) USING (product, line, region, method)
JOIN current_observations c
  ON series_id = concat_ws('||', product, line, region) AND c.period = i.period
WHERE horizon = 1 AND coverage = 0.95 AND feature = 'Sell-Thru'
  AND value NOT BETWEEN lower_bound - 0.001 AND upper_bound + 0.001
