WITH q AS (
  SELECT device_name, quantile_cont(volume_m3, 0.25) AS q1, quantile_cont(volume_m3, 0.75) AS q3
  FROM readings GROUP BY device_name
), f AS (SELECT device_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT r.uplink_id, r.pos, r.device_name, r.timestamp, r.volume_m3, r.hour
FROM readings r JOIN f ON r.device_name IS NOT DISTINCT FROM f.device_name
WHERE f.lo - r.volume_m3 > 1e-9 OR r.volume_m3 - f.hi > 1e-9
