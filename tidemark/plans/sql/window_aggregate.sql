-- Amount per title and 5 s window with the first non-null order time.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), w AS (SELECT title, (epoch_us(ingest_time) // 5000000) * 5000000 AS ws, money, seq, trade_no, user_id, create_time FROM o)
SELECT title, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 5000000) AS window_end,
       sum(money)::BIGINT AS money, NULL::VARCHAR AS trade_no, 0::BIGINT AS user_id,
       arg_min(create_time, seq) FILTER (WHERE create_time IS NOT NULL) AS create_time
FROM w GROUP BY title, ws
