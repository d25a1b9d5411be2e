-- uses: series_screening
SELECT series_id, n_months, last_period,
       CASE WHEN n_months <= 12 THEN 'avg' WHEN n_months <= 24 THEN 'tsnostl'
            WHEN n_months < 72 THEN 'tsall' ELSE 'ml' END AS route,
       (last_period - to_months(2 * held_out - 1))::DATE AS validation_start,
       (last_period - to_months(held_out - 1))::DATE AS test_start
FROM (SELECT *, nullif(least(12, n_months // 5), 0) AS held_out FROM series_screening)
WHERE verdict = 'kept'
