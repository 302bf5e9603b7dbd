WITH entries AS (
  SELECT uplink_id, device_name,
         CAST(generate_subscripts(message_volume_registers, 1) - 1 AS INTEGER) AS pos,
         unnest(message_volume_registers) AS entry
  FROM uplinks
), all_entries AS (
  SELECT e.uplink_id, e.pos, e.device_name, e.entry, r.uplink_id IS NOT NULL AS ok,
         coalesce(strpos(e.entry, '=>'), 0) > 0 AS has_sep
  FROM entries e LEFT JOIN readings r ON e.uplink_id = r.uplink_id AND e.pos = r.pos
), checked AS (
  SELECT *, CASE WHEN has_sep THEN
      CASE length(trim(substr(entry, 1, strpos(entry, '=>') - 1)))
        WHEN 19 THEN try_strptime(trim(substr(entry, 1, strpos(entry, '=>') - 1)) || '+00:00', '%Y-%m-%d %H:%M:%S%z')
        WHEN 25 THEN try_strptime(trim(substr(entry, 1, strpos(entry, '=>') - 1)), '%Y-%m-%d %H:%M:%S%z') END END AS ts
  FROM all_entries WHERE NOT ok
)
SELECT uplink_id, pos, device_name, entry,
       CASE WHEN NOT has_sep THEN 'no_separator' WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_volume' END AS reason
FROM checked
