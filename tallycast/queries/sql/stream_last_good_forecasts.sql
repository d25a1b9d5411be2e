-- uses: final_attempts
WITH serving AS (
  SELECT series_id, run_id, init_time, forecasts,
         EXISTS (SELECT 1 FROM series_outcomes later
                 WHERE later.series_id = own.series_id AND later.init_time > own.init_time)
           AS is_stale
  FROM final_attempts own
  WHERE NOT failed AND len(forecasts) > 0
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY init_time DESC, run_id DESC) = 1
)
SELECT series_id, run_id, init_time, is_stale, f.period,
       if(regexp_full_match(f.horizon, '[0-9]{1,9}'), try_cast(f.horizon AS INT), NULL) AS horizon,
       CASE WHEN isinf(f.actual) THEN 0 WHEN NOT isnan(f.actual) THEN f.actual END AS actual,
       f.forecast, f.method, f.is_best, f.coverage
FROM (SELECT * EXCLUDE (forecasts), unnest(forecasts) AS f FROM serving)
