SELECT device_name, avg(volume_m3) AS mean_volume, quantile_cont(volume_m3, 0.5) AS median_volume,
       stddev_samp(volume_m3) AS std_volume
FROM readings GROUP BY device_name
