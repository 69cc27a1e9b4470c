-- The late-tolerant report rendered as text lines.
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
  SELECT *, (tu // 10000000) * 10000000 AS ws FROM hw WHERE hi IS NULL OR hi < (tu // 10000000) * 10000000 + 73000000
), r AS (
  SELECT key, sum(value)::BIGINT AS total,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(ws + 10000000), '%Y-%m-%d %H:%M:%S') AS end_time,
       list(event_time ORDER BY line_no) AS event_times
FROM w GROUP BY key, ws
)
SELECT key, start_time,
       '分组key:' || key || ',聚合值:' || total::VARCHAR || ',窗⼝开始结束:[' || start_time || '~' || end_time
       || '),窗⼝所有事件时间:[' || array_to_string(event_times, ', ') || ']' AS report
FROM r
