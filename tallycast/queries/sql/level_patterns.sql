-- For each level, which of product, line and region are 'Total'.
SELECT * FROM (VALUES
  (0, [true, true, true]), (1, [false, true, true]), (2, [false, false, true]),
  (3, [true, true, false]), (4, [false, false, false])
) AS patterns (node_level, summed)
