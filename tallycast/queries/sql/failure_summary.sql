-- uses: final_attempts
WITH attempts AS (
  SELECT *, regexp_replace(trim(message, ' '), '[0-9]+', '#', 'g') AS pattern,
         count(*) OVER (PARTITION BY run_id, route) AS n_attempted
  FROM final_attempts
)
SELECT run_id, route, step, count(*) AS n_failed, n_attempted,
       count(*) / n_attempted AS failure_rate,
       first(pattern ORDER BY alike DESC, pattern) AS top_message
FROM (
  SELECT *, count(pattern) OVER (PARTITION BY run_id, route, step, pattern) AS alike
  FROM attempts WHERE failed
)
GROUP BY run_id, route, step, n_attempted
