-- Usable orders (title and event time present), one row per trade number.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT trade_no, title, money, user_id, create_time, ingest_time, seq FROM o
WHERE title IS NOT NULL AND create_time IS NOT NULL
