-- On every third order of a title, the sum of its last five orders.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), p AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY seq) AS pos,
         sum(money) OVER (PARTITION BY title ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM o
)
SELECT title, pos::BIGINT AS position, s::BIGINT AS money FROM p WHERE pos % 3 = 0
