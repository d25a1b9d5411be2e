-- uses: weekly_panel
WITH weeks AS (
  SELECT series_id, period, value,
         avg(value) OVER (PARTITION BY series_id ORDER BY period ROWS 2 PRECEDING) AS forecast
  FROM weekly_panel WHERE feature = 'Sell-Thru'
), points AS (
  SELECT origin.series_id, horizon::INT AS horizon, origin.period + 7 * horizon::INT AS period,
         later.value AS actual, origin.forecast
  FROM (SELECT *, unnest(range(1, 13)) AS horizon FROM weeks) origin
  LEFT JOIN weeks later
    ON later.series_id = origin.series_id AND later.period = origin.period + 7 * horizon::INT
), known AS (
  SELECT *, count(actual) OVER w AS n_errors,
         quantile_cont(abs(actual - forecast), [0.8, 0.95]) OVER w AS widths
  FROM points
  WINDOW w AS (PARTITION BY series_id, horizon ORDER BY period
               RANGE BETWEEN UNBOUNDED PRECEDING AND to_weeks(horizon) PRECEDING)
)
SELECT series_id, period, horizon, unnest([0.8, 0.95])::DOUBLE AS coverage, actual, forecast,
       unnest(if(n_errors >= 4, widths, [NULL, NULL])) AS width
FROM known
