-- Each order as a labelled VideoOrder{...} line; nulls print as null.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(user_id) AS user_id, any_value(create_time) AS create_time,
         any_value(ingest_time) AS ingest_time, any_value(seq) AS seq
  FROM course_orders GROUP BY trade_no
)
SELECT trade_no, 'orders' AS label,
       'VideoOrder{tradeNo=''' || coalesce(trade_no, 'null') || ''', title=''' || coalesce(title, 'null')
       || ''', money=' || coalesce(money::VARCHAR, 'null') || ', userId=' || coalesce(user_id::VARCHAR, 'null')
       || ', createTime=' || coalesce(strftime(timezone('UTC', create_time), '%Y-%m-%d %H:%M:%S'), 'null') || '}' AS text
FROM o
