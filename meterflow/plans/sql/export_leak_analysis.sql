-- Verdict and report risk level per meter of the text export. Needs the export with a
-- row_pos column (its row position), which orders readings that share a timestamp.
SELECT v.device_name, v.readings, v.zscore_outliers, v.night_ratio, v.night_leak_events, v.flow_periods,
       v.flow_volume, v.risk_score, v.risk_score >= 4 AS is_leaking, r.report_score,
       CASE WHEN r.report_score >= 7 THEN 'HIGH' WHEN r.report_score >= 4 THEN 'MEDIUM'
            WHEN r.report_score >= 1 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level
FROM (
  SELECT *, CAST((CASE WHEN zscore_outliers > 5 THEN 2 ELSE 0 END)
          + (CASE WHEN night_ratio - 0.5 > 1e-9 THEN 3 WHEN night_ratio - 0.3 > 1e-9 THEN 2 ELSE 0 END)
          + least(flow_periods, 5) AS INTEGER) AS risk_score
  FROM leak_verdict_inputs
) v JOIN (
  SELECT device_name, CAST((CASE WHEN zscore_outliers > 10 THEN 2 ELSE 0 END)
          + (CASE WHEN night_ratio - 0.5 > 1e-9 THEN 3 WHEN night_ratio - 0.3 > 1e-9 THEN 2 ELSE 0 END)
          + least(flow_periods, 5) AS INTEGER) AS report_score
  FROM leak_verdict_inputs
) r ON v.device_name IS NOT DISTINCT FROM r.device_name
