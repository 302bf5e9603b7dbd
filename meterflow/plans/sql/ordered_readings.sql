SELECT row_number() OVER (ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos) - 1 AS position,
       uplink_id, pos, device_name, timestamp, volume_m3
FROM readings
