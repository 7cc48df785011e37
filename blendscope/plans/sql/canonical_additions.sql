-- uses: _p1_clean
SELECT 'P1' AS Site, RecordID AS record_id, Lot AS LOT_NUM, Batch AS BATCH_NUM, mat AS MaterialID,
       TargetWeight AS TARGET, AddWeight AS ACTUAL, OrderWeight AS TRGT_WGHT, end_time AS END_TIME
FROM p1_parts
UNION ALL
SELECT 'P2', a.ADD_ID, a.LOT_NUM, a.BATCH_NUM, a.MaterialID, a.TARGET, a.ACTUAL, o.TRGT_WGHT, a.END_TIME
FROM p2_additions a LEFT JOIN p2_orders o ON a.LOT_NUM = o.LOT_NUM
