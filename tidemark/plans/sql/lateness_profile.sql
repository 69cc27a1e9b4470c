-- Requests by whole seconds behind the greatest earlier event time, with the cumulative share.
WITH req AS (
  SELECT seq, any_value(url) AS url, any_value(create_time) AS create_time, any_value(city) AS city
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT *, epoch_us(create_time) AS t FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), hw AS (
  SELECT greatest(0, coalesce(max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0)) AS behind
  FROM kept
), counts AS (
  SELECT (behind + 999999) // 1000000 AS behind_s, count(*) AS requests FROM hw GROUP BY 1
)
SELECT behind_s, requests, sum(requests) OVER (ORDER BY behind_s) / sum(requests) OVER () AS covered FROM counts
