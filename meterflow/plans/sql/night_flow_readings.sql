SELECT uplink_id, pos, device_name, timestamp, volume_m3, hour, date
FROM readings WHERE hour IN (23, 0, 1, 2, 3, 4, 5) AND volume_m3 > 0.01
