-- Both plants' additions, the first record of each key.
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Site, LOT_NUM, BATCH_NUM, MaterialID ORDER BY record_id) AS rn FROM (
      SELECT 'P1' AS Site, RecordID AS record_id, Lot AS LOT_NUM, Batch AS BATCH_NUM, mat AS MaterialID,
             TargetWeight AS TARGET, AddWeight AS ACTUAL, end_time AS END_TIME FROM p1_parts
      UNION ALL
      SELECT 'P2', ADD_ID, LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL, END_TIME FROM p2_additions
    )
  ) WHERE rn = 1
)
