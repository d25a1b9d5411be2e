-- The levels above the bottom of product > line crossed with region, and what each keeps.
SELECT * FROM (VALUES
  ('total', false, false, false), ('product', true, false, false), ('region', false, false, true),
  ('product+line', true, true, false), ('product+region', true, false, true)
) AS levels (level_name, by_product, by_line, by_region)
