WITH s AS (SELECT DISTINCT device_name FROM readings),
m AS (SELECT device_name, avg(volume_m3) AS mu, stddev_pop(volume_m3) AS sd,
             quantile_cont(volume_m3, 0.25) AS q1, quantile_cont(volume_m3, 0.75) AS q3 FROM readings GROUP BY 1),
z AS (SELECT r.device_name,
             count(*) FILTER (WHERE m.sd > 0 AND abs(r.volume_m3 - m.mu) / m.sd - 3 > 1e-9) AS zscore_outliers,
             count(*) FILTER (WHERE (m.q1 - 1.5 * (m.q3 - m.q1)) - r.volume_m3 > 1e-9 OR r.volume_m3 - (m.q3 + 1.5 * (m.q3 - m.q1)) > 1e-9) AS iqr_outliers,
             count(*) FILTER (WHERE r.hour IN (23, 0, 1, 2, 3, 4, 5) AND r.volume_m3 > 0.01) AS night_leak_events
      FROM readings r JOIN m ON r.device_name IS NOT DISTINCT FROM m.device_name GROUP BY 1),
n AS (SELECT device_name, count(*) AS high_nights FROM (
        SELECT device_name, date, sum(volume_m3) AS t FROM readings WHERE hour IN (23, 0, 1, 2, 3, 4, 5) GROUP BY 1, 2
      ) WHERE t - 0.03 > 1e-9 GROUP BY 1),
sp AS (SELECT device_name, count(*) AS spikes FROM (
        SELECT device_name, volume_m3, avg(volume_m3) OVER w AS rm, stddev_samp(volume_m3) OVER w AS rs FROM readings
        WINDOW w AS (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
      ) WHERE rs IS NOT NULL AND volume_m3 - (rm + 3 * rs) > 1e-9 GROUP BY 1),
d AS (SELECT device_name, date, sum(volume_m3) AS daily_total FROM readings GROUP BY 1, 2),
dq AS (SELECT device_name, quantile_cont(daily_total, 0.75) + 1.5 * (quantile_cont(daily_total, 0.75) - quantile_cont(daily_total, 0.25)) AS th FROM d GROUP BY 1),
hd AS (SELECT d.device_name, count(*) AS high_days FROM d JOIN dq ON d.device_name IS NOT DISTINCT FROM dq.device_name WHERE d.daily_total - dq.th > 1e-9 GROUP BY 1)
SELECT s.device_name, coalesce(z.zscore_outliers, 0) AS zscore_outliers, coalesce(z.iqr_outliers, 0) AS iqr_outliers,
       coalesce(z.night_leak_events, 0) AS night_leak_events, coalesce(n.high_nights, 0) AS high_nights,
       coalesce(sp.spikes, 0) AS spikes, coalesce(hd.high_days, 0) AS high_days
FROM s LEFT JOIN z ON s.device_name IS NOT DISTINCT FROM z.device_name
LEFT JOIN n ON s.device_name IS NOT DISTINCT FROM n.device_name
LEFT JOIN sp ON s.device_name IS NOT DISTINCT FROM sp.device_name
LEFT JOIN hd ON s.device_name IS NOT DISTINCT FROM hd.device_name
