-- All requests per (url, http_code, 60 s window every 5 s), and those monitoring counted in time.
WITH req AS (
  SELECT seq, any_value(url) AS url, any_value(http_code) AS http_code,
         any_value(create_time) AS create_time
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT * FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), hw AS (
  SELECT url, http_code, epoch_us(create_time) AS t,
         max(epoch_us(create_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM kept
), win AS (
  SELECT url, http_code, (t // 5000000) * 5000000 - 55000000 + j * 5000000 AS ws, hi
  FROM hw, range(0, 12) r(j)
)
SELECT url, http_code AS code, count(*)::BIGINT AS count,
       (count(*) FILTER (WHERE hi IS NULL OR hi < ws + 60000000 + 63000000))::BIGINT AS live_count,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(ws + 60000000), '%Y-%m-%d %H:%M:%S') AS end_time
FROM win GROUP BY url, http_code, ws
