-- Both plants' kept records, tagged by Site.
clean_all AS (
  SELECT 'P1' AS Site, LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL, TRGT_WGHT, END_TIME FROM p1_clean
  UNION ALL
  SELECT 'P2', LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL, TRGT_WGHT, END_TIME FROM p2_clean
)
