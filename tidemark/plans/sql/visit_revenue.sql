-- Visits (a pause of 30 minutes starts a new one) and the orders placed during each.
WITH r AS (
  SELECT DISTINCT seq, user_id, epoch_us(create_time) AS t FROM access_logs
  WHERE create_time IS NOT NULL AND user_id IS NOT NULL AND user_id NOT IN ('', '0')
    AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) >= 1800000000, true) AS starts FROM r
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY t, seq) AS visit FROM marked
), v AS (
  SELECT user_id, min(t) AS first, max(t) AS last, count(*) AS requests FROM numbered GROUP BY user_id, visit
), o AS (
  SELECT DISTINCT trade_no, user_id::VARCHAR AS user_id, money, epoch_us(create_time) AS t FROM course_orders
)
SELECT v.user_id, make_timestamptz(first) AS visit_start, make_timestamptz(last) AS visit_end,
       any_value(requests)::BIGINT AS requests, count(o.trade_no)::BIGINT AS orders,
       coalesce(sum(o.money), 0)::BIGINT AS revenue
FROM v LEFT JOIN o ON o.user_id = v.user_id AND o.t >= first AND o.t < last + 1800000000
GROUP BY v.user_id, first, last
