-- uses: current_observations
SELECT series_id, feature, period,
       CASE WHEN feature = 'Covid' AND period = DATE '2020-02-01' THEN 1
            WHEN feature = 'Covid' AND period = DATE '2020-03-01' THEN 0 ELSE value END AS value,
       min(period) FILTER (feature = 'Sell-Thru') OVER (PARTITION BY series_id) AS first_period,
       max(period) FILTER (feature = 'Sell-Thru') OVER (PARTITION BY series_id) AS last_period
FROM current_observations
WHERE NOT contains(feature, 'Launch')
QUALIFY period BETWEEN first_period AND last_period
