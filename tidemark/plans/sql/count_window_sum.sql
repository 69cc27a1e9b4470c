-- Sum of each complete group of five consecutive orders per title.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), p AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY seq) AS pos FROM o
)
SELECT title, ((pos - 1) // 5 + 1)::BIGINT AS window_no, sum(money)::BIGINT AS money,
       arg_min_null(trade_no, seq) AS trade_no, arg_min_null(user_id, seq) AS user_id,
       arg_min_null(create_time, seq) AS create_time
FROM p GROUP BY title, (pos - 1) // 5 HAVING count(*) = 5
