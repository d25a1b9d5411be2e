SELECT *, coalesce(nullif(concat_ws('+',
         if(by_product, 'product', NULL), if(by_segment, 'segment', NULL),
         if(by_region, 'region', NULL), if(by_nation, 'nation', NULL)), ''), 'total') AS level_name
FROM (VALUES (false), (true)) products(by_product),
     (VALUES (false), (true)) segments(by_segment),
     (VALUES (false, false), (true, false), (true, true)) places(by_region, by_nation)
