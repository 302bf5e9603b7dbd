SELECT device_name, timestamp, count(*) AS copies, count(DISTINCT uplink_id) AS messages,
       min(volume_m3) AS min_volume, max(volume_m3) AS max_volume
FROM readings GROUP BY device_name, timestamp HAVING count(*) >= 2
