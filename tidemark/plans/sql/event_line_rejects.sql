-- Malformed lines with the first failing check: fields, time, then value.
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
)
SELECT line_no, line,
       CASE WHEN n < 3 THEN 'fields' WHEN t IS NULL THEN 'time' ELSE 'value' END AS reason
FROM p WHERE n < 3 OR t IS NULL OR value IS NULL
