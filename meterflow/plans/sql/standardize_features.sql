WITH m AS (
  SELECT device_name, avg(volume_m3) AS mv, stddev_pop(volume_m3) AS sv, avg(hour) AS mh, stddev_pop(hour) AS sh,
         avg(day_of_week) AS mw, stddev_pop(day_of_week) AS sw
  FROM readings GROUP BY device_name
)
SELECT r.uplink_id, r.pos, r.device_name,
       CASE WHEN m.sv > 0 THEN (r.volume_m3 - m.mv) / m.sv ELSE 0.0 END AS volume_z,
       CASE WHEN m.sh > 0 THEN (r.hour - m.mh) / m.sh ELSE 0.0 END AS hour_z,
       CASE WHEN m.sw > 0 THEN (r.day_of_week - m.mw) / m.sw ELSE 0.0 END AS weekday_z
FROM readings r JOIN m ON r.device_name IS NOT DISTINCT FROM m.device_name
