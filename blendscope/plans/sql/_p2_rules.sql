-- The newer plant's additions joined to their orders, and its four lot rules.
p2_ord AS (
  SELECT LOT_NUM, TRGT_WGHT, row_number() OVER () AS opos FROM p2_orders
),
p2_joined AS (
  SELECT a.*, o.TRGT_WGHT, o.opos FROM p2_additions a LEFT JOIN p2_ord o ON a.LOT_NUM = o.LOT_NUM
),
p2_batch_counts AS (
  SELECT LOT_NUM, BATCH_NUM, max(END_TIME) AS bt,
         count(DISTINCT MaterialID) + max(CASE WHEN MaterialID IS NULL THEN 1 ELSE 0 END) AS ningreds
  FROM p2_joined GROUP BY LOT_NUM, BATCH_NUM
),
p2_lot_times AS (
  SELECT LOT_NUM, CASE WHEN count(END_TIME) = count(*) THEN max(END_TIME) END AS EndTime,
         CASE WHEN count(BATCH_NUM) = count(*) THEN max(BATCH_NUM) END AS max_batch
  FROM p2_joined GROUP BY LOT_NUM
),
p2_missing AS (
  SELECT LOT_NUM FROM p2_batch_counts GROUP BY LOT_NUM HAVING count(DISTINCT ningreds) > 1
),
p2_ranges AS (
  SELECT LOT_NUM, MaterialID,
         CASE WHEN count(TARGET) = count(*) THEN max(TARGET) - min(TARGET) END AS TarRange,
         CASE WHEN count(ACTUAL) = count(*) THEN max(ACTUAL) - min(ACTUAL) END AS ActRange,
         CASE WHEN count(END_TIME) = count(*) THEN max(END_TIME) END AS EndTime
  FROM p2_joined GROUP BY LOT_NUM, MaterialID
),
p2_value_errors AS (
  SELECT * FROM p2_ranges WHERE TarRange > 1000 OR ActRange > 1000
),
p2_zero AS (
  SELECT DISTINCT LOT_NUM FROM p2_joined WHERE MaterialID = 0
),
p2_one_batch AS (
  SELECT LOT_NUM FROM p2_lot_times WHERE max_batch = 1
),
p2_bad AS (
  SELECT LOT_NUM FROM p2_missing UNION SELECT LOT_NUM FROM p2_value_errors
  UNION SELECT LOT_NUM FROM p2_zero UNION SELECT LOT_NUM FROM p2_one_batch
)
