-- uses: event_calendar
SELECT *,
       lead(value, 1) OVER w AS lead_1, lead(value, 2) OVER w AS lead_2,
       lead(value, 3) OVER w AS lead_3, lead(value, 4) OVER w AS lead_4,
       lead(value, 5) OVER w AS lead_5, lead(value, 6) OVER w AS lead_6
FROM event_calendar
WINDOW w AS (PARTITION BY series_id, feature ORDER BY period)
