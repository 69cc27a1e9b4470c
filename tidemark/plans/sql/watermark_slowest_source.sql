-- Per request, the least of all sources' greatest earlier event times, minus 3 s and 1 ms.
WITH req AS (
  SELECT seq, any_value(url) AS url, any_value(create_time) AS create_time, any_value(city) AS city
  FROM access_logs GROUP BY seq
), kept AS (
  SELECT *, epoch_us(create_time) AS t FROM req
  WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), named AS (
  SELECT seq, create_time, t, coalesce(lower(regexp_replace(city, '^[\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+|[\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+$', '', 'g')), '') AS source FROM kept
), tops AS (
  SELECT n.seq, s.source,
         max(CASE WHEN n.source = s.source THEN t END)
           OVER (PARTITION BY s.source ORDER BY n.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM named n CROSS JOIN (SELECT DISTINCT source FROM named) s
), least AS (
  SELECT seq, count(*) = count(top) AS ready, min(top) AS top, arg_min(source, (top, source)) AS slowest FROM tops GROUP BY seq
)
SELECT seq, source, create_time, CASE WHEN ready THEN make_timestamptz(top - 3001000) END AS watermark,
       CASE WHEN ready THEN slowest END AS slowest
FROM named JOIN least USING (seq)
