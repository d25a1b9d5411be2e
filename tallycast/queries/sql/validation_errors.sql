-- uses: latest_forecasts
SELECT *, if(period < DATE '2021-01-01', actual - forecast, NULL) AS miss
FROM latest_forecasts
WHERE method <> 'ensembleCombo'
