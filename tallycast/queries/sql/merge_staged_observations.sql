-- uses: current_observations, validate_staged_observations
WITH changes AS (
  SELECT series_id, date_trunc('month', v.period)::DATE AS period, feature, value AS sent, sent_at
  FROM validate_staged_observations v
  JOIN (SELECT DISTINCT staged_id, sent_at FROM staged_observations) USING (staged_id)
  WHERE reject_reason IS NULL AND domain = 'devices'
  QUALIFY row_number() OVER (
    PARTITION BY series_id, date_trunc('month', v.period), feature
    ORDER BY sent_at DESC, staged_id DESC) = 1
), judged AS (
  SELECT *, CASE WHEN loaded_at IS NULL THEN 'inserted'
                 WHEN sent_at > loaded_at THEN 'updated' ELSE 'kept' END AS action
  FROM current_observations FULL JOIN changes USING (series_id, period, feature)
)
SELECT series_id, period, feature, if(action = 'kept', value, sent) AS value,
       if(action = 'kept', loaded_at, sent_at) AS loaded_at, action
FROM judged
