-- Per title: orders, total, highest amount, its order (earliest on ties), first order.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT title, count(*)::BIGINT AS orders, sum(money)::BIGINT AS money_sum, max(money) AS money_max,
       arg_max(trade_no, (money, -seq)) AS max_trade_no, arg_min(trade_no, seq) AS first_trade_no
FROM o GROUP BY title
