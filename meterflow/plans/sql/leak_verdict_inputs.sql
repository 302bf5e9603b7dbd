-- Per series: the three scored detectors of the leak verdict.
WITH base AS (
  SELECT device_name, count(*) AS readings, avg(volume_m3) AS mu, stddev_pop(volume_m3) AS sd,
         avg(volume_m3) FILTER (WHERE hour IN (23, 0, 1, 2, 3, 4, 5)) AS night_avg,
         avg(volume_m3) FILTER (WHERE hour NOT IN (23, 0, 1, 2, 3, 4, 5)) AS day_avg,
         count(*) FILTER (WHERE hour IN (23, 0, 1, 2, 3, 4, 5) AND volume_m3 > 0.01) AS night_leak_events
  FROM readings GROUP BY device_name
), z AS (
  SELECT r.device_name, count(*) FILTER (WHERE b.sd > 0 AND abs(r.volume_m3 - b.mu) / b.sd - 3 > 1e-9) AS zscore_outliers
  FROM readings r JOIN base b ON r.device_name IS NOT DISTINCT FROM b.device_name GROUP BY r.device_name
), p AS (
  SELECT device_name, count(DISTINCT period_id) AS flow_periods, sum(volume_m3) AS flow_volume
  FROM flow_period_members GROUP BY device_name
)
SELECT b.device_name, b.readings, z.zscore_outliers,
       CASE WHEN b.day_avg IS NULL OR b.day_avg <= 0 THEN 0.0 ELSE b.night_avg / b.day_avg END AS night_ratio,
       b.night_leak_events, coalesce(p.flow_periods, 0) AS flow_periods, coalesce(p.flow_volume, 0.0) AS flow_volume
FROM base b JOIN z ON b.device_name IS NOT DISTINCT FROM z.device_name
LEFT JOIN p ON b.device_name IS NOT DISTINCT FROM p.device_name
