-- Users who went from a course's page to the cart, the checkout and an order within an hour.
WITH e AS (
  SELECT user_id, epoch_us(create_time) AS t, split_part(url, '?', 1) AS page FROM access_logs
  WHERE create_time IS NOT NULL AND user_id IS NOT NULL AND user_id NOT IN ('', '0')
), o AS (
  SELECT user_id::VARCHAR AS user_id, epoch_us(create_time) AS t FROM course_orders WHERE create_time IS NOT NULL AND money >= 0
), s1 AS (
  SELECT DISTINCT user_id, t FROM e WHERE page LIKE '%/course/detail'
), s2 AS (
  SELECT s1.*, (SELECT min(e.t) FROM e WHERE e.user_id = s1.user_id AND e.t >= s1.t AND page LIKE '%/cart/add') AS t2 FROM s1
), s3 AS (
  SELECT s2.*, (SELECT min(e.t) FROM e WHERE e.user_id = s2.user_id AND e.t >= s2.t2 AND page LIKE '%/checkout/submit') AS t3 FROM s2
), s4 AS (
  SELECT s3.*, (SELECT min(o.t) FROM o WHERE o.user_id = s3.user_id AND o.t >= s3.t3) AS t4 FROM s3
), r AS (
  SELECT t // 3600000000 AS hour, user_id,
         max(CASE WHEN t4 < t + 3600000000 THEN 4 WHEN t3 < t + 3600000000 THEN 3 WHEN t2 < t + 3600000000 THEN 2 ELSE 1 END) AS reached
  FROM s4 GROUP BY ALL
)
SELECT make_timestamptz(hour * 3600000000) AS hour_start, step::INT AS step,
       count(*) FILTER (reached >= step)::BIGINT AS users, count(*) FILTER (reached >= step) / count(*) AS share
FROM r, range(1, 5) AS steps(step) GROUP BY hour, step
