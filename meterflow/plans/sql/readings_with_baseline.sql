WITH n AS (SELECT device_name, count(*) AS n FROM readings GROUP BY device_name),
e AS (SELECT r.* FROM readings r JOIN n ON r.device_name IS NOT DISTINCT FROM n.device_name WHERE n.n >= 24),
b AS (
  SELECT device_name, hour, quantile_cont(volume_m3, 0.5) AS baseline_median, avg(volume_m3) AS baseline_mean,
         stddev_samp(volume_m3) AS baseline_std
  FROM e GROUP BY device_name, hour
)
SELECT e.uplink_id, e.pos, e.device_name, e.timestamp, e.volume_m3, e.hour,
       b.baseline_median, b.baseline_mean, b.baseline_std,
       e.volume_m3 - b.baseline_median AS deviation,
       CASE WHEN b.baseline_median <> 0 THEN (e.volume_m3 - b.baseline_median) / b.baseline_median * 100 END AS deviation_percent
FROM e JOIN b ON e.device_name IS NOT DISTINCT FROM b.device_name AND e.hour = b.hour
