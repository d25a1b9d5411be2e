-- uses: prediction_intervals
SELECT method, horizon, coverage, count(*) AS n_rows,
       count(*) FILTER (actual < lower_bound - 1e-6) AS n_below,
       count(*) FILTER (actual > upper_bound + 1e-6) AS n_above,
       1 - (n_below + n_above) / n_rows AS hit_rate, avg(width) AS mean_width
FROM prediction_intervals
WHERE actual + forecast + width IS NOT NULL
GROUP BY method, horizon, coverage
