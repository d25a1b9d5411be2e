-- uses: validation_errors
SELECT *, (position = 1)::INT AS is_best
FROM (
  SELECT product, line, region, method, count(miss) AS n_scored,
         list_avg(list_sort(list(abs(miss)))) AS mae,
         row_number() OVER (
           PARTITION BY product, line, region ORDER BY n_scored DESC, mae, method)::INT AS position
  FROM validation_errors
  GROUP BY product, line, region, method
)
