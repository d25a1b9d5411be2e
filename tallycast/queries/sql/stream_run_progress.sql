SELECT run_id, route, time_bucket(INTERVAL 10 MINUTE, init_time) AS window_start,
       count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       coalesce(sum(n_rows) FILTER (NOT failed), 0)::BIGINT AS n_forecast_rows
FROM (
  SELECT DISTINCT run_id, series_id, init_time, route, failed, len(forecasts) AS n_rows
  FROM series_outcomes
)
GROUP BY ALL
