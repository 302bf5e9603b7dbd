WITH s AS (
  SELECT device_name, flow_periods,
         CASE WHEN zscore_outliers > 10 THEN 2 ELSE 0 END AS zp,
         CASE WHEN night_ratio - 0.5 > 1e-9 THEN 3 WHEN night_ratio - 0.3 > 1e-9 THEN 2 ELSE 0 END AS np
  FROM leak_verdict_inputs
), t AS (SELECT *, CAST(zp + np + least(flow_periods, 5) AS INTEGER) AS report_score FROM s)
SELECT device_name, report_score,
       CASE WHEN report_score >= 7 THEN 'HIGH' WHEN report_score >= 4 THEN 'MEDIUM' WHEN report_score >= 1 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
       CASE WHEN report_score >= 7 THEN 'Immediate investigation recommended'
            WHEN report_score >= 4 THEN 'Monitoring and investigation recommended'
            WHEN report_score >= 1 THEN 'Continue monitoring'
            ELSE 'No significant leakage indicators detected' END AS advice,
       list_filter([CASE WHEN np > 0 THEN 'night_ratio' END, CASE WHEN flow_periods > 0 THEN 'continuous_flow' END,
                    CASE WHEN zp > 0 THEN 'statistical' END], lambda x: x IS NOT NULL) AS reasons
FROM t
