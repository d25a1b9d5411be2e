SELECT * FROM series_outcomes
QUALIFY row_number() OVER (PARTITION BY run_id, series_id ORDER BY init_time DESC) = 1
