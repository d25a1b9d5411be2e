-- uses: select_preferred_method, panel_targets
SELECT product, line, region, horizon, count(*) AS n_rows, avg(abs(actual - forecast)) AS mae,
       avg(abs(actual - value)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
FROM select_preferred_method f
JOIN panel_targets t
  ON series_id = concat_ws('||', product, line, region) AND t.period = f.period - INTERVAL 12 MONTH
WHERE node_level IS NOT NULL AND actual - forecast IS NOT NULL
GROUP BY product, line, region, horizon
