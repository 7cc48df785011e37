-- The newer plant's error log.
err_candidates AS (
  SELECT m.LOT_NUM, t.EndTime, 'Missing' AS ErrorType FROM p2_missing m JOIN p2_lot_times t USING (LOT_NUM)
  UNION ALL
  SELECT LOT_NUM, EndTime, 'Value Error' FROM p2_value_errors
  UNION ALL
  SELECT o.LOT_NUM, t.EndTime, 'One Batch' FROM p2_one_batch o JOIN p2_lot_times t USING (LOT_NUM)
),
err_log AS (
  SELECT LOT_NUM, EndTime, ErrorType FROM (
    SELECT *, row_number() OVER (PARTITION BY LOT_NUM ORDER BY EndTime NULLS LAST, ErrorType) AS rn FROM err_candidates
  ) WHERE rn = 1
),
err_daily AS (
  SELECT CAST(EndTime AS DATE) AS day, ErrorType, count(*) AS n FROM err_log WHERE EndTime IS NOT NULL GROUP BY 1, 2
)
