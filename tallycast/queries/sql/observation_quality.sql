WITH marked AS (
  SELECT *, date_trunc('month', period) AS month,
         series_id IS NOT NULL AND period IS NOT NULL AND row_number() OVER cell = 1 AS opens_cell,
         count(*) OVER cell AS cell_rows,
         count(DISTINCT if(isfinite(value), value, NULL)) OVER cell AS cell_values
  FROM observations
  WINDOW cell AS (PARTITION BY domain, feature, series_id, date_trunc('month', period))
)
SELECT domain, feature, count(*) AS n_rows,
       count(*) FILTER (series_id IS NULL OR period IS NULL) AS n_keyless,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
       count(*) FILTER (day(period) <> 1) AS n_off_month,
       count(*) FILTER (date_diff('month', month, loaded_at) >= 2) AS n_late,
       count(*) FILTER (opens_cell) AS n_cells,
       count(*) FILTER (opens_cell AND cell_rows > 1) AS n_repeated,
       count(*) FILTER (opens_cell AND cell_values > 1) AS n_conflicting
FROM marked
GROUP BY ALL
