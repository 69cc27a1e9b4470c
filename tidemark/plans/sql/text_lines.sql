-- Each distinct metric line as text, one carriage return at its end removed.
SELECT regexp_replace(any_value(line), '\r$', '') AS value FROM metric_lines GROUP BY line_no
