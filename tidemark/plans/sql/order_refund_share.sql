-- Per title and event-time hour: orders, refunds, gross revenue, refunded amount and share.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money,
         any_value(create_time) AS create_time
  FROM course_orders GROUP BY trade_no
), h AS (
  SELECT title, money::BIGINT AS money, (epoch_us(create_time) // 3600000000) * 3600000000 AS hs
  FROM o WHERE create_time IS NOT NULL
), a AS (
  SELECT title, hs, count(*) AS orders, count(*) FILTER (WHERE money < 0) AS refunds,
         coalesce(sum(money) FILTER (WHERE money > 0), 0) AS gross,
         coalesce(sum(-money) FILTER (WHERE money < 0), 0) AS refunded
  FROM h GROUP BY title, hs
)
SELECT title, make_timestamptz(hs) AS hour_start, orders::BIGINT AS orders, refunds::BIGINT AS refunds,
       gross::BIGINT AS gross, refunded::BIGINT AS refunded,
       CASE WHEN gross > 0 THEN refunded::DOUBLE / gross END AS refund_share
FROM a
