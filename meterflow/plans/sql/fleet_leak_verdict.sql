SELECT *, risk_score >= 4 AS is_leaking FROM (
  SELECT *, CAST((CASE WHEN zscore_outliers > 5 THEN 2 ELSE 0 END)
          + (CASE WHEN night_ratio - 0.5 > 1e-9 THEN 3 WHEN night_ratio - 0.3 > 1e-9 THEN 2 ELSE 0 END)
          + least(flow_periods, 5) AS INTEGER) AS risk_score
  FROM leak_verdict_inputs
)
