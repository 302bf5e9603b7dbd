SELECT * FROM (
  SELECT uplink_id, pos, device_name, timestamp, volume_m3,
         avg(volume_m3) OVER w AS rolling_mean, stddev_samp(volume_m3) OVER w AS rolling_std
  FROM readings
  WINDOW w AS (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
) WHERE rolling_std IS NOT NULL AND volume_m3 - (rolling_mean + 3 * rolling_std) > 1e-9
