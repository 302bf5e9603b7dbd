SELECT uplink_id, pos, device_name, timestamp, volume_m3,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 3600000000.0 AS time_diff_hours,
       volume_m3 - lag(volume_m3) OVER w AS volume_diff
FROM readings
WINDOW w AS (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos)
