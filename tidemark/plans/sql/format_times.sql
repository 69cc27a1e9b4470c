-- Event time as whole epoch milliseconds and as UTC text, from the instant and from the millis.
SELECT DISTINCT seq, epoch_us(create_time) // 1000 AS epoch_ms,
       strftime(timezone('UTC', create_time), '%Y-%m-%d %H:%M:%S') AS create_text,
       strftime(make_timestamp((epoch_us(create_time) // 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS ms_text
FROM access_logs
