SELECT p_type AS product, c_mktsegment AS segment, r_name AS region, n_name AS nation,
       date_trunc('month', o_orderdate)::DATE AS period,
       fsum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE p_type || c_mktsegment || r_name || n_name IS NOT NULL AND o_orderdate IS NOT NULL
  AND isfinite(l_extendedprice * (1 - l_discount))
GROUP BY p_type, c_mktsegment, r_name, n_name, period
QUALIFY period < max(period) OVER ()
