-- Runs of a user's failed logins, each under 60 s after the previous failure, with at least three.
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
), f AS (
  SELECT * FROM hw WHERE (hi IS NULL OR tu >= hi) AND value = -1
), g AS (
  SELECT *, CASE WHEN lag(tu) OVER (PARTITION BY key ORDER BY line_no) IS NULL
                   OR tu - lag(tu) OVER (PARTITION BY key ORDER BY line_no) >= 60000000
                 THEN 1 ELSE 0 END AS starts
  FROM f
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run FROM g
)
SELECT key AS "user", count(*)::BIGINT AS failures, min(line_no) AS first_line, max(line_no) AS last_line,
       arg_min(event_time, line_no) AS first_time, arg_max(event_time, line_no) AS last_time
FROM r GROUP BY key, run HAVING count(*) >= 3
