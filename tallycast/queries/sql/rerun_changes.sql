WITH cells AS (
  SELECT product, line, region, [product, line, region]::JSON::VARCHAR AS node, start_time,
         period, horizon, method, max(forecast) FILTER (isfinite(forecast)) AS forecast,
         dense_rank() OVER (PARTITION BY product, line, region ORDER BY start_time) AS run
  FROM stored_forecasts WHERE coverage = 0.8
  GROUP BY product, line, region, start_time, period, horizon, method
), reruns AS (
  SELECT *, lag(start_time) OVER (PARTITION BY node ORDER BY run) AS previous_start_time
  FROM (SELECT DISTINCT product, line, region, node, start_time, run FROM cells)
  QUALIFY run > 1
), compared AS (
  SELECT *
  FROM (SELECT node, run, period, horizon, method, forecast AS later FROM cells)
  FULL JOIN (SELECT node, run + 1 AS run, period, horizon, method, forecast AS earlier FROM cells)
    USING (node, run, period, horizon, method)
)
SELECT product, line, region, start_time, previous_start_time,
       count(later) FILTER (earlier IS NULL) AS n_added,
       count(earlier) FILTER (later IS NULL) AS n_removed,
       count(*) FILTER (later <> earlier) AS n_changed,
       count(*) FILTER (later = earlier) AS n_same,
       max(abs(later - earlier)) AS max_change
FROM reruns JOIN compared USING (node, run)
GROUP BY ALL
