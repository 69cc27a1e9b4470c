-- Orders, revenue and highest amount per title in 24 h windows of order time, one every 5 s.
WITH o AS (
  SELECT trade_no, any_value(title) AS title, any_value(money) AS money, any_value(create_time) AS create_time
  FROM course_orders GROUP BY trade_no
), panes AS (
  SELECT title, epoch_us(create_time) // 5000000 AS pane, count(*) AS orders, sum(money) AS revenue, max(money) AS top_money
  FROM o WHERE create_time IS NOT NULL GROUP BY title, pane
), w AS (
  SELECT title, unnest(range(pane - 17279, pane + 1)) AS start, orders, revenue, top_money FROM panes
)
SELECT title, make_timestamptz(start * 5000000) AS window_start, make_timestamptz((start + 17280) * 5000000) AS window_end,
       sum(orders)::BIGINT AS orders, sum(revenue)::BIGINT AS revenue, max(top_money) AS top_money
FROM w GROUP BY title, start
