-- The export with a parsed message time and the number of decodable quoted entries per row.
WITH src AS (
  SELECT device_name, message_date AS message_date_text, message_volume_registers,
         regexp_extract_all(message_volume_registers, '"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}) => ([\d.]+) m3"', 1) AS clocks,
         regexp_extract_all(message_volume_registers, '"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}) => ([\d.]+) m3"', 2) AS vols
  FROM register_exports
)
SELECT device_name,
       CASE WHEN regexp_full_match(message_date_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}(:\d{2})?)')
         THEN try_strptime(
           regexp_extract(message_date_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
           regexp_extract(message_date_text, '[T ](\d{2}:\d{2}:\d{2})', 1) || '.' ||
           rpad(regexp_extract(message_date_text, '^[^.]*\.(\d{1,6})', 1), 6, '0') ||
           CASE WHEN message_date_text LIKE '%Z' THEN '+00:00'
                WHEN regexp_matches(message_date_text, '[+-]\d{2}$') THEN right(message_date_text, 3) || ':00'
                ELSE right(message_date_text, 6) END,
           '%Y-%m-%d %H:%M:%S.%f%z') AT TIME ZONE 'UTC' END AS message_date,
       message_date_text, message_volume_registers,
       CAST(coalesce(len(list_filter(list_zip(clocks, vols), lambda z:
            try_strptime(z[1], '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
            AND regexp_full_match(z[2], '(\d+\.?\d*|\.\d+)'))), 0) AS INTEGER) AS entries
FROM src
