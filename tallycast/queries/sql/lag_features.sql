-- uses: prepare_panel
SELECT *,
       lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
       lag(value, 4) OVER w AS lag_4, lag(value, 5) OVER w AS lag_5, lag(value, 6) OVER w AS lag_6,
       lag(value, 7) OVER w AS lag_7, lag(value, 8) OVER w AS lag_8, lag(value, 9) OVER w AS lag_9,
       lag(value, 10) OVER w AS lag_10, lag(value, 11) OVER w AS lag_11,
       lag(value, 12) OVER w AS lag_12
FROM prepare_panel
WINDOW w AS (PARTITION BY series_id, feature ORDER BY period)
