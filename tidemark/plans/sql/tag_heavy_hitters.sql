-- Tags with at least 1% of all tag occurrences, with their exact counts.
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
), c AS (
  SELECT toks[position] AS token, count(*) AS n FROM t WHERE toks[position] <> '' GROUP BY 1
)
SELECT token, n::BIGINT AS est_count FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
