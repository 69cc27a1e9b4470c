-- Pairs of different titles with a common known buyer, refund corrections left out.
WITH b AS (
  SELECT DISTINCT user_id, title FROM course_orders WHERE user_id <> 0 AND title IS NOT NULL AND money >= 0
), n AS (SELECT title, count(*) AS buyers FROM b GROUP BY title)
SELECT x.title, y.title AS other_title, count(*)::BIGINT AS buyers, count(*)::DOUBLE / any_value(n.buyers) AS share
FROM b x JOIN b y ON x.user_id = y.user_id AND x.title <> y.title JOIN n ON n.title = x.title
GROUP BY x.title, y.title
