WITH d AS (
  SELECT device_name, date, sum(volume_m3) AS daily_total, count(*) AS hour_count FROM readings GROUP BY device_name, date
), q AS (
  SELECT device_name, quantile_cont(daily_total, 0.75) + 1.5 * (quantile_cont(daily_total, 0.75) - quantile_cont(daily_total, 0.25)) AS threshold
  FROM d GROUP BY device_name
)
SELECT d.device_name, d.date, d.daily_total, d.hour_count, q.threshold
FROM d JOIN q ON d.device_name IS NOT DISTINCT FROM q.device_name WHERE d.daily_total - q.threshold > 1e-9
