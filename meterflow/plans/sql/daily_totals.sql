SELECT device_name, date, sum(volume_m3) AS total_volume FROM readings GROUP BY device_name, date
