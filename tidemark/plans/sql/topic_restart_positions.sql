-- Runs of consecutive offsets per topic partition: offset minus row number is the same within a run.
WITH m AS (
  SELECT DISTINCT topic, partition, "offset" FROM topic_messages
), numbered AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM m
), runs AS (
  SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset FROM numbered GROUP BY topic, partition, run
)
SELECT topic, partition, first_offset, last_offset,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1, 0) AS missing,
       max(last_offset) OVER (PARTITION BY topic, partition) + 1 AS next_offset
FROM runs
