-- uses: final_attempts
SELECT run_id, pieces[1] AS product, pieces[2] AS line, pieces[3] AS region, f.period,
       if(regexp_full_match(f.horizon, '[0-9]{1,9}'), try_cast(f.horizon AS INT), NULL) AS horizon,
       CASE WHEN isinf(f.actual) THEN 0 WHEN NOT isnan(f.actual) THEN f.actual END AS actual,
       f.forecast, f.method, f.is_best, f.coverage, init_time, start_time, end_time
FROM (
  SELECT run_id, init_time, string_split(series_id, '||') AS pieces, unnest(forecasts) AS f
  FROM final_attempts WHERE NOT failed
)
LEFT JOIN forecast_runs USING (run_id)
