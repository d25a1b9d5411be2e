-- uses: panel_targets, event_calendar, hierarchy_nodes
WITH events AS (
  SELECT series_id, product, feature, e.period AS launch, avg(t.value) AS baseline
  FROM event_calendar e
  JOIN hierarchy_nodes USING (series_id)
  JOIN panel_targets t USING (series_id)
  WHERE node_level = 4 AND e.value > 0 AND date_diff('month', t.period, e.period) BETWEEN 7 AND 18
  GROUP BY ALL
  HAVING count(*) = 12 AND baseline >= 1
)
SELECT product, feature, date_diff('month', launch, period)::INT AS month_offset,
       count(*) AS n_events, sum(value) / sum(baseline) AS uplift,
       median(value / baseline) AS median_ratio
FROM events JOIN panel_targets USING (series_id)
WHERE abs(month_offset) <= 6
GROUP BY ALL
