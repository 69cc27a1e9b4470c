-- Amount per title in 20 s processing-time windows every 5 s, fields of the window's first order.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), w AS (
  SELECT title, (epoch_us(ingest_time) // 5000000) * 5000000 - 15000000 + j * 5000000 AS ws,
         money, seq, trade_no, user_id, create_time
  FROM o, range(0, 4) r(j)
)
SELECT title, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 20000000) AS window_end,
       sum(money)::BIGINT AS money, arg_min_null(trade_no, seq) AS trade_no,
       arg_min_null(user_id, seq) AS user_id, arg_min_null(create_time, seq) AS create_time
FROM w GROUP BY title, ws
