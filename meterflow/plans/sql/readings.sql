-- Hourly readings decoded from uplinks: one row per register entry that has a
-- valid clock (optionally with offset) before the first '=>' and a finite number after it.
WITH entries AS (
  SELECT uplink_id, device_name, message_date AT TIME ZONE 'UTC' AS message_date,
         CAST(generate_subscripts(message_volume_registers, 1) - 1 AS INTEGER) AS pos,
         unnest(message_volume_registers) AS entry
  FROM uplinks
), split AS (
  SELECT *, strpos(entry, '=>') AS sep FROM entries
), parts AS (
  SELECT *, trim(substr(entry, 1, sep - 1)) AS clock,
         trim(replace(replace(trim(substr(entry, sep + 2)), ' m3', ''), '"', '')) AS vtext
  FROM split WHERE sep > 0
), parsed AS (
  SELECT *,
    CASE length(clock)
      WHEN 19 THEN try_strptime(clock || '+00:00', '%Y-%m-%d %H:%M:%S%z')
      WHEN 25 THEN try_strptime(clock, '%Y-%m-%d %H:%M:%S%z') END AT TIME ZONE 'UTC' AS ts,
    CASE WHEN regexp_full_match(vtext, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(vtext AS DOUBLE) END AS v
  FROM parts
)
SELECT uplink_id, pos, device_name, message_date, ts AS timestamp, v AS volume_m3,
       CAST(substr(clock, 12, 2) AS INTEGER) AS hour,
       CAST(isodow(CAST(substr(clock, 1, 10) AS DATE)) - 1 AS INTEGER) AS day_of_week,
       CAST(substr(clock, 1, 10) AS DATE) AS date
FROM parsed
WHERE ts IS NOT NULL AND v IS NOT NULL AND isfinite(v)
