-- uses: select_preferred_method, current_observations
SELECT product, line, region, f.period, horizon, forecast, f.actual AS old_actual,
       coalesce(value, f.actual) AS actual,
       CASE WHEN f.actual IS NULL AND value IS NOT NULL THEN 'filled'
            WHEN f.actual <> value THEN 'restated' ELSE 'unchanged' END AS status
FROM select_preferred_method f
LEFT JOIN (SELECT * FROM current_observations WHERE feature = 'Sell-Thru') c
  ON series_id = concat_ws('||', product, line, region) AND c.period = f.period
