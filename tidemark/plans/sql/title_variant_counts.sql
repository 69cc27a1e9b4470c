-- Orders per title in lower case without outer white space, with the titles as written.
WITH o AS (SELECT DISTINCT trade_no, title FROM course_orders)
SELECT lower(regexp_replace(title, '^[\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+|[\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+$', '', 'g')) AS title_key, count(*)::BIGINT AS orders,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS variants
FROM o GROUP BY title_key
