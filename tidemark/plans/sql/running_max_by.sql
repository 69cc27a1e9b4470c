-- For each order, the title's highest-amount order so far (earliest on ties).
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), r AS (
  SELECT seq, title,
         max({'money': money, 'neg_seq': -seq, 'trade_no': trade_no, 'user_id': user_id, 'create_time': create_time})
           OVER (PARTITION BY title ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
  FROM o
)
SELECT seq, b.trade_no AS trade_no, title, b.money::BIGINT AS money, b.user_id AS user_id,
       b.create_time AS create_time
FROM r
