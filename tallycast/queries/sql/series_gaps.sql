-- uses: current_observations
WITH targets AS (
  SELECT * FROM current_observations WHERE feature = 'Sell-Thru'
), axis AS (
  SELECT series_id,
         unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
  FROM targets GROUP BY series_id
), months AS (
  SELECT series_id, period, value, count(value) OVER w AS stretch,
         lag(value) OVER w AS earlier, lead(value) OVER w AS later
  FROM axis LEFT JOIN targets USING (series_id, period)
  WINDOW w AS (PARTITION BY series_id ORDER BY period)
)
SELECT series_id, min(period) AS gap_start, max(period) AS gap_end, count(*)::INT AS n_months,
       max(earlier) AS value_before, max(later) AS value_after
FROM months
WHERE value IS NULL
GROUP BY series_id, stretch
