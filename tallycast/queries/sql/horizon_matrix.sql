-- uses: select_preferred_method
SELECT product, line, region, period, max(actual) AS actual,
       max(forecast) FILTER (horizon = 1) AS h_1, max(forecast) FILTER (horizon = 2) AS h_2,
       max(forecast) FILTER (horizon = 3) AS h_3, max(forecast) FILTER (horizon = 4) AS h_4,
       max(forecast) FILTER (horizon = 5) AS h_5, max(forecast) FILTER (horizon = 6) AS h_6,
       max(forecast) FILTER (horizon = 7) AS h_7, max(forecast) FILTER (horizon = 8) AS h_8,
       max(forecast) FILTER (horizon = 9) AS h_9, max(forecast) FILTER (horizon = 10) AS h_10,
       max(forecast) FILTER (horizon = 11) AS h_11, max(forecast) FILTER (horizon = 12) AS h_12,
       sum(abs(forecast - nearer)) AS total_revision
FROM (
  SELECT *, lag(forecast IGNORE NULLS) OVER (
              PARTITION BY product, line, region, period ORDER BY horizon) AS nearer
  FROM select_preferred_method
)
GROUP BY ALL
