SELECT device_name, date, sum(volume_m3) AS daily_total, avg(volume_m3) AS daily_mean,
       stddev_samp(volume_m3) AS daily_std, max(volume_m3) AS daily_max, count(*) AS hour_count
FROM readings GROUP BY device_name, date
