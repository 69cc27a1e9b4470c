-- Requests set aside with a reason: blank_url first, then no_event_time.
SELECT seq, any_value(url) AS url, any_value(create_time) AS create_time,
       CASE WHEN url IS NULL OR NOT regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'blank_url'
            ELSE 'no_event_time' END AS reason
FROM access_logs
WHERE url IS NULL OR NOT regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') OR create_time IS NULL
GROUP BY seq, url, create_time
