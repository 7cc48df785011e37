WITH logged AS (
  SELECT 'P1' AS Site, Lot AS LOT_NUM, Batch AS BATCH_NUM, MaterialID FROM p1_log
  UNION ALL
  SELECT 'P2', LOT_NUM, BATCH_NUM, MaterialID FROM p2_additions
),
batches AS (
  SELECT Site, LOT_NUM, BATCH_NUM, list_sort(list(DISTINCT MaterialID)) AS codes
  FROM logged WHERE BATCH_NUM IS NOT NULL AND MaterialID IS NOT NULL AND MaterialID <> 0
  GROUP BY Site, LOT_NUM, BATCH_NUM
),
without AS (
  SELECT code, list_filter(codes, lambda c: c <> code) AS rest, count(*) AS n
  FROM (SELECT codes, unnest(codes) AS code FROM batches) GROUP BY ALL
),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS contexts, sum(a.n)::BIGINT AS batches_a, sum(b.n)::BIGINT AS batches_b
  FROM without a JOIN without b ON a.rest = b.rest AND a.code < b.code
  WHERE len(a.rest) > 0
  GROUP BY a.code, b.code
)
SELECT *, (SELECT count(*) FROM batches WHERE list_contains(codes, code_a) AND list_contains(codes, code_b)) AS together FROM pairs
