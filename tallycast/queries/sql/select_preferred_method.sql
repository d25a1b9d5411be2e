-- uses: latest_forecasts
SELECT * EXCLUDE (is_best)
FROM latest_forecasts
WINDOW node AS (PARTITION BY product, line, region)
QUALIFY method = if(bool_or(method = 'ensembleCombo') OVER node, 'ensembleCombo',
                    min(method) FILTER (is_best = 1) OVER node)
