-- Total and first known order time per title and 5 s window of ingest_time.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT title, make_timestamptz(epoch_us(ingest_time) // 5000000 * 5000000) AS window_start,
       make_timestamptz((epoch_us(ingest_time) // 5000000 + 1) * 5000000) AS window_end,
       sum(money)::BIGINT AS money, arg_min(create_time, seq) FILTER (WHERE create_time IS NOT NULL) AS create_time
FROM o GROUP BY title, window_start, window_end
