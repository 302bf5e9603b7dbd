WITH q AS (
  SELECT device_name, quantile_cont(volume_m3, 0.25) AS q1, quantile_cont(volume_m3, 0.75) AS q3
  FROM readings GROUP BY device_name
)
SELECT device_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
