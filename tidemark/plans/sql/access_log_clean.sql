-- One row per usable request (visible URL character, event time present), values as delivered.
SELECT seq, any_value(title) AS title, any_value(url) AS url, any_value(method) AS method,
       any_value(http_code) AS http_code, any_value(body) AS body,
       any_value(create_time) AS create_time, any_value(user_id) AS user_id,
       any_value(city) AS city
FROM access_logs
WHERE create_time IS NOT NULL AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
GROUP BY seq
