-- Final count per (url, 60 s window every 5 s): a request counts in a window
-- ending at e when hi (greatest earlier create_time of usable requests) < e + 63 s.
WITH req AS (
  SELECT seq, any_value(url) AS url,
         any_value(create_time) AS create_time
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT * FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), hw AS (
  SELECT url, epoch_us(create_time) AS t,
         max(epoch_us(create_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM kept
), win AS (
  SELECT url, (t // 5000000) * 5000000 - 55000000 + j * 5000000 AS ws, hi
  FROM hw, range(0, 12) r(j)
)
SELECT url, NULL::INTEGER AS code, count(*)::BIGINT AS count,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(ws + 60000000), '%Y-%m-%d %H:%M:%S') AS end_time,
       '每5秒统计近1分接⼝PV' AS type
FROM win
WHERE hi IS NULL OR hi < ws + 60000000 + 63000000
GROUP BY url, ws
