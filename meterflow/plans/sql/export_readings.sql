-- Hourly readings of the text export: well-formed quoted entries with an offset only.
WITH src AS (
  SELECT device_name, message_date, message_volume_registers AS regs,
         regexp_extract_all(message_volume_registers, '"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}) => ([\d.]+) m3"', 1) AS clocks,
         regexp_extract_all(message_volume_registers, '"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}) => ([\d.]+) m3"', 2) AS vols
  FROM register_exports
), m AS (
  SELECT device_name, message_date, CAST(generate_subscripts(clocks, 1) - 1 AS INTEGER) AS pos,
         unnest(clocks) AS clock, unnest(vols) AS vtext
  FROM src
), p AS (
  SELECT *, try_strptime(clock, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS ts,
         CASE WHEN regexp_full_match(vtext, '(\d+\.?\d*|\.\d+)') THEN TRY_CAST(vtext AS DOUBLE) END AS v
  FROM m
), d AS (
  SELECT *, CASE WHEN regexp_full_match(message_date, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}(:\d{2})?)')
    THEN try_strptime(
      regexp_extract(message_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
      regexp_extract(message_date, '[T ](\d{2}:\d{2}:\d{2})', 1) || '.' ||
      rpad(regexp_extract(message_date, '^[^.]*\.(\d{1,6})', 1), 6, '0') ||
      CASE WHEN message_date LIKE '%Z' THEN '+00:00'
           WHEN regexp_matches(message_date, '[+-]\d{2}$') THEN right(message_date, 3) || ':00'
           ELSE right(message_date, 6) END,
      '%Y-%m-%d %H:%M:%S.%f%z') AT TIME ZONE 'UTC' END AS md
  FROM p
)
SELECT device_name, md AS message_date, pos, ts AS timestamp, v AS volume_m3,
       CAST(substr(clock, 12, 2) AS INTEGER) AS hour,
       CAST(isodow(CAST(substr(clock, 1, 10) AS DATE)) - 1 AS INTEGER) AS day_of_week,
       CAST(substr(clock, 1, 10) AS DATE) AS date
FROM d WHERE ts IS NOT NULL AND v IS NOT NULL
