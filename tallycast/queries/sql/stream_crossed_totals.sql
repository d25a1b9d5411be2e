-- uses: crossed_membership
SELECT level_name, product, line, region, period,
       coalesce(fsum(value), 0) AS total, count(value) AS n_series
FROM current_observations JOIN crossed_membership ON series_id = bottom_id
WHERE feature = 'Sell-Thru'
GROUP BY ALL
