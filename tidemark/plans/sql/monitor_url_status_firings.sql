-- Every emission of status monitoring: the on-time count of a window (trigger_seq null),
-- then one running update per accepted late request.
WITH req AS (
  SELECT seq, any_value(url) AS url, any_value(http_code) AS http_code,
         any_value(create_time) AS create_time
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT * FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), hw AS (
  SELECT seq, url, http_code, epoch_us(create_time) AS t,
         max(epoch_us(create_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM kept
), win AS (
  SELECT seq, url, http_code, (t // 5000000) * 5000000 - 55000000 + j * 5000000 AS ws, hi
  FROM hw, range(0, 12) r(j)
), tagged AS (
  SELECT *, CASE WHEN hi IS NULL OR hi < ws + 63000000 THEN 'on_time' ELSE 'late' END AS status
  FROM win WHERE hi IS NULL OR hi < ws + 123000000
), on_time AS (
  SELECT url, http_code, ws, count(*) AS n FROM tagged WHERE status = 'on_time'
  GROUP BY url, http_code, ws
), late AS (
  SELECT url, http_code, ws, seq,
         row_number() OVER (PARTITION BY url, http_code, ws ORDER BY seq) AS k
  FROM tagged WHERE status = 'late'
), firings AS (
  SELECT url, http_code, ws, NULL::BIGINT AS trigger_seq, n AS count FROM on_time
  UNION ALL
  SELECT l.url, l.http_code, l.ws, l.seq, coalesce(o.n, 0) + l.k
  FROM late l LEFT JOIN on_time o
    ON l.url = o.url AND l.http_code IS NOT DISTINCT FROM o.http_code AND l.ws = o.ws
)
SELECT url, http_code AS code,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(ws + 60000000), '%Y-%m-%d %H:%M:%S') AS end_time,
       trigger_seq, count::BIGINT AS count
FROM firings
