-- uses: market_sales, market_levels
SELECT level_name, if(by_product, s.product, 'Total') AS product,
       if(by_segment, s.segment, 'Total') AS segment, if(by_region, s.region, 'Total') AS region,
       if(by_nation, s.nation, 'Total') AS nation, period,
       fsum(s.revenue) AS revenue, count(*) AS n_active
FROM market_sales s, market_levels
GROUP BY ALL
