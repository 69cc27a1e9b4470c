-- Left fold per title: the first order unchanged, later rows the title and running total.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
), r AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY seq) AS n,
         sum(money) OVER (PARTITION BY title ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total
  FROM o
)
SELECT seq, CASE WHEN n = 1 THEN trade_no END AS trade_no, title, total::BIGINT AS money,
       CASE WHEN n = 1 THEN user_id ELSE 0 END::BIGINT AS user_id,
       CASE WHEN n = 1 THEN create_time END AS create_time
FROM r
