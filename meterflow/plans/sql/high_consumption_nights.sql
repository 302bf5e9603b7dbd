SELECT * FROM (
  SELECT device_name, date, sum(volume_m3) AS total_volume, avg(volume_m3) AS avg_volume,
         count(*) AS record_count, count(*) AS hour_count
  FROM readings WHERE hour IN (23, 0, 1, 2, 3, 4, 5) GROUP BY device_name, date
) WHERE total_volume - 0.03 > 1e-9
