WITH r AS (
  SELECT device_name, min(volume_m3) AS mn, max(volume_m3) AS mx FROM readings GROUP BY 1
), g AS (
  SELECT device_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r
), w AS (SELECT device_name, lo, (hi - lo) / 50 AS width FROM g),
b AS (
  SELECT x.device_name, least(CAST(floor(CASE WHEN abs(q - round(q)) <= 1e-9 THEN round(q) ELSE q END) AS INTEGER) + 1, 50) AS bin
  FROM (SELECT r.device_name, (r.volume_m3 - w.lo) / w.width AS q FROM readings r JOIN w ON r.device_name IS NOT DISTINCT FROM w.device_name) x
), c AS (SELECT device_name, bin, count(*) AS readings FROM b GROUP BY 1, 2),
grid AS (SELECT device_name, lo, width, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM w)
SELECT grid.device_name, grid.bin, grid.lo + (grid.bin - 1) * grid.width AS lower, grid.lo + grid.bin * grid.width AS upper,
       coalesce(c.readings, 0) AS readings
FROM grid LEFT JOIN c ON grid.device_name IS NOT DISTINCT FROM c.device_name AND grid.bin = c.bin
