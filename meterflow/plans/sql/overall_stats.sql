SELECT device_name, count(*) AS readings, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       sum(volume_m3) AS total_volume, avg(volume_m3) AS mean_volume,
       quantile_cont(volume_m3, 0.5) AS median_volume, max(volume_m3) AS max_volume
FROM readings GROUP BY device_name
