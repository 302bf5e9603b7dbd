SELECT device_name, count(*) AS readings, count(*) >= 10 AS forest_eligible,
       count(*) >= 20 AS dbscan_eligible, count(*) >= 24 AS baseline_eligible
FROM readings GROUP BY device_name
