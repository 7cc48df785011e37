-- The newer plant's kept records: first record per key, good lots, after the cutoff, complete.
p2_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LOT_NUM, MaterialID, BATCH_NUM ORDER BY ADD_ID, opos) AS rn
    FROM p2_joined
  ) WHERE rn = 1
),
p2_clean AS (
  SELECT ADD_ID, LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL, END_TIME, TRGT_WGHT
  FROM p2_first f
  WHERE NOT EXISTS (SELECT 1 FROM p2_bad b WHERE b.LOT_NUM = f.LOT_NUM)
    AND END_TIME > TIMESTAMP '2019-01-01 00:00:00'
    AND ADD_ID IS NOT NULL AND LOT_NUM IS NOT NULL AND BATCH_NUM IS NOT NULL AND MaterialID IS NOT NULL
    AND TARGET IS NOT NULL AND ACTUAL IS NOT NULL AND END_TIME IS NOT NULL AND TRGT_WGHT IS NOT NULL
)
