-- uses: horizon_dataset, lag_features, event_calendar
WITH past AS (
  SELECT series_id, period AS origin, list(feature ORDER BY feature) AS features,
         flatten(list([value, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10,
                       lag_11] ORDER BY feature)) AS lags
  FROM lag_features GROUP BY series_id, period
), wanted AS (
  SELECT *, (period + to_months(unnest(range(1, 7))))::DATE AS later
  FROM (SELECT DISTINCT series_id, period FROM horizon_dataset)
  JOIN (SELECT DISTINCT series_id, feature FROM event_calendar) USING (series_id)
), planned AS (
  SELECT w.series_id, w.period, list_sort(list(DISTINCT w.feature)) AS events,
         list(value ORDER BY w.feature, later) AS leads
  FROM wanted w
  LEFT JOIN event_calendar c
    ON c.series_id = w.series_id AND c.feature = w.feature AND c.period = later
  GROUP BY w.series_id, w.period
)
SELECT series_id, origin, horizon, period, actual, split, features, lags,
       coalesce(events, []) AS events, coalesce(leads, []) AS leads
FROM horizon_dataset
JOIN past USING (series_id, origin)
LEFT JOIN planned USING (series_id, period)
