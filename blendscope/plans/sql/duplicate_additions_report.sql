-- uses: _p1_clean
WITH r AS (
  SELECT 'P1' AS Site, RecordID AS rid, Lot AS LOT_NUM, Batch AS b, mat AS m FROM p1_parts
  UNION ALL
  SELECT 'P2', ADD_ID, LOT_NUM, BATCH_NUM, MaterialID FROM p2_additions
),
per_lot AS (
  SELECT Site, LOT_NUM, count(*) AS rows, count(DISTINCT rid) AS records,
         count(DISTINCT (coalesce(b::VARCHAR, 'null'), coalesce(m::VARCHAR, 'null'))) AS keys
  FROM r GROUP BY Site, LOT_NUM
)
SELECT Site, LOT_NUM, rows - records AS resent_rows, records - keys AS repeated_keys
FROM per_lot WHERE rows - records > 0 OR records - keys > 0
