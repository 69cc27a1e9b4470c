-- Usable requests excluded from every 60 s window they fall in: hi >= latest end + 63 s.
WITH req AS (
  SELECT seq, any_value(url) AS url, any_value(http_code) AS http_code,
         any_value(create_time) AS create_time, any_value(user_id) AS user_id,
         any_value(title) AS title
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT * FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), hw AS (
  SELECT *, epoch_us(create_time) AS t,
         max(epoch_us(create_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM kept
)
SELECT seq, url, http_code, create_time, user_id, title
FROM hw
WHERE hi IS NOT NULL AND hi >= (t // 5000000) * 5000000 + 60000000 + 63000000
