WITH p AS (
  SELECT device_name, period_id, count(*) AS duration_hours, sum(volume_m3) AS total_volume
  FROM flow_period_members GROUP BY device_name, period_id
), s AS (SELECT DISTINCT device_name FROM readings)
SELECT s.device_name, count(p.period_id) AS periods, coalesce(sum(p.total_volume), 0.0) AS total_volume,
       avg(p.duration_hours) AS mean_duration
FROM s LEFT JOIN p ON s.device_name IS NOT DISTINCT FROM p.device_name GROUP BY s.device_name
