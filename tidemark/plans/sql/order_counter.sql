-- Order count per non-null title as decimal text in the counter hash.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT 'VIDEO_ORDER_COUNTER' AS hash, title AS field, count(*)::VARCHAR AS value
FROM o WHERE title IS NOT NULL GROUP BY title
