WITH o AS (
  SELECT *, volume_m3 > 0.005 AS high, lag(timestamp) OVER w AS prev_ts, lag(volume_m3 > 0.005) OVER w AS prev_high
  FROM readings
  WINDOW w AS (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos)
), s AS (
  SELECT *, sum(CASE WHEN high AND coalesce(prev_high, false)
                          AND epoch_us(timestamp) - epoch_us(prev_ts) <= 7200000000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY device_name ORDER BY timestamp, message_date NULLS FIRST, uplink_id, pos
                    ROWS UNBOUNDED PRECEDING) AS run
  FROM o
), c AS (SELECT *, count(*) OVER (PARTITION BY device_name, run) AS run_n FROM s WHERE high)
SELECT uplink_id, pos, device_name, timestamp, volume_m3,
       CAST(dense_rank() OVER (PARTITION BY device_name ORDER BY run) AS INTEGER) AS period_id
FROM c WHERE run_n >= 3
