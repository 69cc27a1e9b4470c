-- Tokens with the 'flatmap:' prefix (trailing empty tokens removed).
WITH m AS (
  SELECT topic, partition, "offset", any_value(value) AS value
  FROM topic_messages GROUP BY topic, partition, "offset"
), s AS (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN NULL
              WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks
  FROM m
), t AS (
  SELECT topic, partition, "offset", unnest(generate_series(1, len(toks))) AS position, toks FROM s
  WHERE len(toks) > 0
)
SELECT topic, partition, "offset", position::INTEGER AS position, 'flatmap:' || toks[position] AS token FROM t
