SELECT uplink_id, pos, device_name, timestamp, volume_m3,
       avg(volume_m3) OVER w AS rolling_mean_6h, stddev_samp(volume_m3) OVER w AS rolling_std_6h
FROM readings
WINDOW w AS (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos
             ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
