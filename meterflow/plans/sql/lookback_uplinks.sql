-- Messages of the seven days before the latest recorded report run.
SELECT uplink_id, device_name, message_date AT TIME ZONE 'UTC' AS message_date, message_volume_registers
FROM uplinks
WHERE message_date >= date_trunc('second', (SELECT max(as_of) FROM report_runs) - INTERVAL 7 DAY)
  AND message_date <= (SELECT max(as_of) FROM report_runs)
