WITH n AS (SELECT device_name, count(*) AS n FROM readings GROUP BY device_name),
e AS (SELECT r.* FROM readings r JOIN n ON r.device_name IS NOT DISTINCT FROM n.device_name WHERE n.n >= 24)
SELECT device_name, hour, quantile_cont(volume_m3, 0.5) AS baseline_median, avg(volume_m3) AS baseline_mean,
       stddev_samp(volume_m3) AS baseline_std
FROM e GROUP BY device_name, hour
