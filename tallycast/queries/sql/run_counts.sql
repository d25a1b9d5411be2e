-- uses: series_screening, final_attempts
SELECT unnest(['read', 'with_target', 'not_singleton', 'kept',
               'succeeded', 'failed', 'pending']) AS stage,
       unnest([count(*), count(*) FILTER (verdict <> 'no_target'),
               count(*) FILTER (verdict IN ('zero_sum', 'kept')),
               count(*) FILTER (verdict = 'kept'),
               count(*) FILTER (verdict = 'kept' AND NOT failed),
               count(*) FILTER (verdict = 'kept' AND failed),
               count(*) FILTER (verdict = 'kept' AND failed IS NULL)]) AS n_series
FROM series_screening
LEFT JOIN (
  SELECT series_id, failed FROM final_attempts
  WHERE run_id = (SELECT last(run_id ORDER BY start_time, run_id) FROM forecast_runs)
) USING (series_id)
