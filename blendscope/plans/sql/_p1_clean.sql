-- The older plant's kept records, stated row by row.
p1_parts AS (
  SELECT *,
    CASE WHEN MaterialID IN (112086, 112186) THEN 115102
         WHEN MaterialID = 112210 THEN 112221
         WHEN MaterialID IN (112283, 112292) THEN 112281
         ELSE MaterialID END AS mat,
    CASE WHEN EndHH BETWEEN 0 AND 23 AND EndNN BETWEEN 0 AND 59 AND EndSS BETWEEN 0 AND 60
         THEN try(make_timestamp(EndYY, EndMM, EndDD, EndHH, EndNN, 0)) + to_seconds(EndSS) END AS end_time
  FROM p1_log
),
p1_batch_counts AS (
  SELECT Lot, Batch, count(DISTINCT mat) + max(CASE WHEN mat IS NULL THEN 1 ELSE 0 END) AS ningreds
  FROM p1_parts GROUP BY Lot, Batch
),
p1_complete_lots AS (
  SELECT Lot FROM p1_batch_counts GROUP BY Lot HAVING count(DISTINCT ningreds) = 1
),
p1_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Lot, mat, Batch ORDER BY RecordID) AS rn FROM p1_parts
  ) WHERE rn = 1
),
p1_clean AS (
  SELECT RecordID, Lot AS LOT_NUM, Batch AS BATCH_NUM, mat AS MaterialID, TargetWeight AS TARGET,
         AddWeight AS ACTUAL, OrderWeight AS TRGT_WGHT, end_time AS END_TIME
  FROM p1_first
  WHERE Lot IN (SELECT Lot FROM p1_complete_lots)
    AND end_time > TIMESTAMP '2018-01-01 00:00:00'
    AND RecordID IS NOT NULL AND Lot IS NOT NULL AND Batch IS NOT NULL AND MaterialID IS NOT NULL
    AND TargetWeight IS NOT NULL AND AddWeight IS NOT NULL AND OrderWeight IS NOT NULL
    AND StartYY IS NOT NULL AND StartMM IS NOT NULL AND StartDD IS NOT NULL
    AND StartHH IS NOT NULL AND StartNN IS NOT NULL AND StartSS IS NOT NULL
    AND EndYY IS NOT NULL AND EndMM IS NOT NULL AND EndDD IS NOT NULL
    AND EndHH IS NOT NULL AND EndNN IS NOT NULL AND EndSS IS NOT NULL
)
