-- Two adjacent failed logins of a user under 5 s apart, late lines dropped first.
WITH l AS (
  SELECT line_no, any_value(line) AS line FROM login_lines GROUP BY line_no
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
), k AS (
  SELECT * FROM hw WHERE hi IS NULL OR tu >= hi
), n AS (
  SELECT *, lead(line_no) OVER (PARTITION BY key ORDER BY tu, line_no) AS line2,
         lead(tu) OVER (PARTITION BY key ORDER BY tu, line_no) AS tu2,
         lead(event_time) OVER (PARTITION BY key ORDER BY tu, line_no) AS time2,
         lead(value) OVER (PARTITION BY key ORDER BY tu, line_no) AS value2
  FROM k
)
SELECT key AS "user", line_no AS first_line, line2 AS second_line, event_time AS first_time, time2 AS second_time
FROM n WHERE value = -1 AND value2 = -1 AND tu2 - tu < 5000000
