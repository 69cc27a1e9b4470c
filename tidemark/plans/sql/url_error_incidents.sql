-- Runs of consecutive minutes in which a fifth or more of a URL's requests failed (5xx).
WITH req AS (
  SELECT DISTINCT seq, url, http_code, create_time FROM access_logs
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), m AS (
  SELECT url, http_code, (epoch_us(create_time) // 60000000) * 60000000 AS ws FROM req
), bad AS (
  SELECT url, ws, count(*) AS requests, count(*) FILTER (WHERE http_code BETWEEN 500 AND 599) AS errors
  FROM m GROUP BY url, ws HAVING errors::DOUBLE / requests >= 0.2
), marked AS (
  SELECT *, coalesce(ws - lag(ws) OVER (PARTITION BY url ORDER BY ws) > 60000000, true) AS starts FROM bad
), runs AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY url ORDER BY ws) AS run FROM marked
)
SELECT url, make_timestamptz(min(ws)) AS start_time, make_timestamptz(max(ws) + 60000000) AS end_time,
       sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors, max(errors::DOUBLE / requests) AS peak_rate
FROM runs GROUP BY url, run
