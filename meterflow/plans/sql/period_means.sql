SELECT device_name, CASE WHEN hour IN (23, 0, 1, 2, 3, 4, 5) THEN 'Nighttime' ELSE 'Daytime' END AS period,
       avg(volume_m3) AS avg_volume, count(*) AS readings
FROM readings GROUP BY 1, 2
