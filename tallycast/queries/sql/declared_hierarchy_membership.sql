-- uses: market_sales, market_levels
SELECT *, count(*) OVER (PARTITION BY node_id) AS n_members
FROM (
  SELECT DISTINCT level_name,
         to_json([if(by_product, product, NULL), if(by_segment, segment, NULL),
                  if(by_region, region, NULL), if(by_nation, nation, NULL)])::VARCHAR AS node_id,
         to_json([product, segment, region, nation])::VARCHAR AS bottom_id
  FROM market_sales, market_levels
)
