SELECT *, (
  SELECT min(later.init_time) FROM series_outcomes later
  WHERE later.series_id = attempt.series_id AND later.init_time > attempt.init_time
    AND NOT later.failed
) AS recovered_at
FROM (
  SELECT DISTINCT run_id, series_id, init_time, route, step, message
  FROM series_outcomes WHERE failed
) attempt
