WITH d AS (
  SELECT uplink_id, count(*) AS decoded, min(timestamp) AS first_reading, max(timestamp) AS last_reading
  FROM readings GROUP BY uplink_id
)
SELECT u.uplink_id, u.device_name, u.message_date AT TIME ZONE 'UTC' AS message_date,
       u.message_volume_registers IS NOT NULL AS has_registers,
       CAST(coalesce(len(u.message_volume_registers), 0) AS INTEGER) AS entries,
       CAST(coalesce(d.decoded, 0) AS INTEGER) AS decoded,
       CAST(coalesce(len(u.message_volume_registers), 0) - coalesce(d.decoded, 0) AS INTEGER) AS rejected,
       d.first_reading, d.last_reading,
       (epoch_us(u.message_date AT TIME ZONE 'UTC') - epoch_us(d.last_reading)) / 3600000000.0 AS delay_hours
FROM uplinks u LEFT JOIN d ON u.uplink_id = d.uplink_id
