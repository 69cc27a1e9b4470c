-- On-time result per window, then one full update per accepted late line.
WITH l AS (
  SELECT line_no, any_value(line) AS line FROM metric_lines GROUP BY line_no
), s AS (
  SELECT line_no, line,
         CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM l
), p AS (
  SELECT line_no, line, len(f) AS n, f[1] AS key, f[2] AS event_time,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS value
  FROM s
), v AS (
  SELECT line_no, key, event_time, t, value FROM p WHERE n >= 3 AND t IS NOT NULL AND value IS NOT NULL
), hw AS (
  SELECT *, epoch_us(t) AS tu,
         max(epoch_us(t)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM v
), w AS (
  SELECT *, (tu // 10000000) * 10000000 AS ws FROM hw
), tagged AS (
  SELECT *, CASE WHEN hi IS NULL OR hi < ws + 13000000 THEN 'on_time' ELSE 'late' END AS status
  FROM w WHERE hi IS NULL OR hi < ws + 73000000
), on_time AS (
  SELECT key, ws, sum(value) AS total FROM tagged WHERE status = 'on_time' GROUP BY key, ws
), late AS (
  SELECT key, ws, line_no,
         sum(value) OVER (PARTITION BY key, ws ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run
  FROM tagged WHERE status = 'late'
), firings AS (
  SELECT key, ws, NULL::BIGINT AS trigger_line, total FROM on_time
  UNION ALL
  SELECT l.key, l.ws, l.line_no, coalesce(o.total, 0) + l.run
  FROM late l LEFT JOIN on_time o ON l.key = o.key AND l.ws = o.ws
)
SELECT key, strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(ws + 10000000), '%Y-%m-%d %H:%M:%S') AS end_time,
       trigger_line, total::BIGINT AS total
FROM firings
