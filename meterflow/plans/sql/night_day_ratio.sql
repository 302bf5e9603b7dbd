WITH a AS (
  SELECT device_name,
         count(*) FILTER (WHERE hour IN (23, 0, 1, 2, 3, 4, 5)) AS night_readings,
         count(*) FILTER (WHERE hour NOT IN (23, 0, 1, 2, 3, 4, 5)) AS day_readings,
         avg(volume_m3) FILTER (WHERE hour IN (23, 0, 1, 2, 3, 4, 5)) AS night_avg,
         avg(volume_m3) FILTER (WHERE hour NOT IN (23, 0, 1, 2, 3, 4, 5)) AS day_avg
  FROM readings GROUP BY device_name
)
SELECT *, CASE WHEN day_avg IS NULL OR day_avg <= 0 THEN 0.0 ELSE night_avg / day_avg END AS ratio FROM a
