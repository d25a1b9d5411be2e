WITH sales AS (
  SELECT p_type, p_brand, r_name, date_trunc('month', o_orderdate)::DATE AS period,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem
  JOIN orders ON l_orderkey = o_orderkey
  JOIN part ON l_partkey = p_partkey
  JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey
  JOIN region ON n_regionkey = r_regionkey
  WHERE p_type || p_brand || r_name IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(revenue)
), sums AS (
  SELECT list_position([7, 3, 1, 6, 0], grouping(p_type, p_brand, r_name)) - 1 AS node_level,
         coalesce(p_type, 'Total') AS product, coalesce(p_brand, 'Total') AS line,
         coalesce(r_name, 'Total') AS region, period, fsum(revenue) AS revenue
  FROM sales
  WHERE period < (SELECT max(period) FROM sales)
  GROUP BY period,
           GROUPING SETS ((), (p_type), (p_type, p_brand), (r_name), (p_type, p_brand, r_name))
), nodes AS (
  SELECT node_level, product, line, region, min(period) AS first_month,
         (SELECT max(period) FROM sales) - INTERVAL 1 MONTH AS origin
  FROM sums GROUP BY node_level, product, line, region
), months AS (
  SELECT *, if(period <= origin, coalesce(revenue, 0), NULL) AS actual
  FROM (
    SELECT *, unnest(generate_series(first_month, origin + INTERVAL 1 YEAR, INTERVAL 1 MONTH))::DATE
              AS period
    FROM nodes
  )
  LEFT JOIN sums USING (node_level, product, line, region, period)
)
SELECT node_level, product, line, region, period,
       strftime(period + INTERVAL 6 MONTH, 'FY%y-Q') || quarter(period + INTERVAL 6 MONTH)
         AS fiscal_quarter,
       actual, if(period > origin, date_diff('month', origin, period), NULL)::INT AS horizon,
       CASE WHEN period > origin THEN avg(actual) FILTER (period > origin - INTERVAL 3 MONTH)
                                      OVER (PARTITION BY node_level, product, line, region)
       END AS forecast
FROM months
