WITH typed AS (
  SELECT DISTINCT staged_id, domain, hierarchy AS series_id, feature,
         trim(date_index, ' ') AS date_text, trim(value, ' ') AS value_text,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
              THEN try_cast(date_text AS DATE) END AS period,
         CASE WHEN regexp_full_match(value_text, '[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(value_text AS DOUBLE))
              THEN try_cast(value_text AS DOUBLE) END AS amount
  FROM staged_observations
)
SELECT staged_id, domain, series_id, feature, period, amount AS value,
       CASE WHEN '' IN (coalesce(trim(domain, ' '), ''), coalesce(trim(series_id, ' '), ''),
                        coalesce(trim(feature, ' '), '')) THEN 'missing_key'
            WHEN period IS NULL THEN 'bad_date'
            WHEN amount IS NULL AND value_text NOT IN ('', 'NA') THEN 'bad_value'
       END AS reject_reason
FROM typed
