-- Orders so far per title, one row per order in arrival order.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT seq, title,
       count(*) OVER (PARTITION BY title ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM o
