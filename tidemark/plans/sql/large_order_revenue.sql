-- Running amount per title over orders above 20; other fields from the title's first order.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT seq,
       first_value(trade_no) OVER (PARTITION BY title ORDER BY seq) AS trade_no, title,
       sum(money) OVER (PARTITION BY title ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS money,
       first_value(user_id) OVER (PARTITION BY title ORDER BY seq) AS user_id,
       first_value(create_time) OVER (PARTITION BY title ORDER BY seq) AS create_time
FROM o WHERE money > 20
