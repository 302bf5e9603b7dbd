WITH q AS (
  SELECT device_name, hour, quantile_cont(volume_m3, 0.25) AS q1, quantile_cont(volume_m3, 0.5) AS median,
         quantile_cont(volume_m3, 0.75) AS q3
  FROM readings GROUP BY 1, 2
), j AS (
  SELECT r.device_name, r.hour, r.volume_m3 AS v, q.q1, q.median, q.q3,
         r.volume_m3 >= q.q1 - 1.5 * (q.q3 - q.q1) - 1e-9 AND r.volume_m3 <= q.q3 + 1.5 * (q.q3 - q.q1) + 1e-9 AS inside
  FROM readings r JOIN q ON r.device_name IS NOT DISTINCT FROM q.device_name AND r.hour = q.hour
)
SELECT device_name, hour, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE inside) AS lower_whisker, max(v) FILTER (WHERE inside) AS upper_whisker,
       coalesce(list(v ORDER BY v) FILTER (WHERE NOT inside), []) AS fliers
FROM j GROUP BY 1, 2
