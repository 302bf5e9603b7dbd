WITH m AS (
  SELECT device_name, avg(volume_m3) AS mu, stddev_pop(volume_m3) AS sd FROM readings GROUP BY device_name
)
SELECT r.uplink_id, r.pos, r.device_name, r.timestamp, r.volume_m3,
       coalesce(m.sd > 0 AND abs(r.volume_m3 - m.mu) / m.sd - 3 > 1e-9, false) AS is_outlier
FROM readings r JOIN m ON r.device_name IS NOT DISTINCT FROM m.device_name
