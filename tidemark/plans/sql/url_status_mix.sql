-- Per URL and event-time hour: requests by status class and the share of 2xx and 3xx.
WITH req AS (
  SELECT DISTINCT seq, url, http_code, create_time FROM access_logs
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), h AS (
  SELECT url, http_code, (epoch_us(create_time) // 3600000000) * 3600000000 AS hs FROM req
)
SELECT url, make_timestamptz(hs) AS hour_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE http_code BETWEEN 200 AND 299)::BIGINT AS s2xx,
       count(*) FILTER (WHERE http_code BETWEEN 300 AND 399)::BIGINT AS s3xx,
       count(*) FILTER (WHERE http_code BETWEEN 400 AND 499)::BIGINT AS s4xx,
       count(*) FILTER (WHERE http_code BETWEEN 500 AND 599)::BIGINT AS s5xx,
       count(*) FILTER (WHERE http_code IS NOT NULL AND NOT http_code BETWEEN 200 AND 599)::BIGINT AS other,
       count(*) FILTER (WHERE http_code IS NULL)::BIGINT AS no_status,
       (count(*) FILTER (WHERE http_code BETWEEN 200 AND 399))::DOUBLE / count(*) AS success_share
FROM h GROUP BY url, hs
