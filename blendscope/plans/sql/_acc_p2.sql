-- Ingredient accuracy of the p2 plant's kept records.
p2_ing AS (
  SELECT LOT_NUM, MaterialID, max(END_TIME) AS EndTime, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS IngredWeight,
         max(CASE WHEN BATCH_NUM = 1 THEN TARGET END) AS FirstBatchIngredWeight
  FROM p2_clean GROUP BY LOT_NUM, MaterialID
),
p2_lot AS (
  SELECT LOT_NUM, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS ActTotalOrderWt, max(TRGT_WGHT) AS OrderWt,
         sum(CASE WHEN BATCH_NUM = 1 THEN TARGET::DECIMAL(38,6) END)::DOUBLE AS FirstBatchTarWt
  FROM p2_clean GROUP BY LOT_NUM
),
p2_acc0 AS (
  SELECT i.LOT_NUM, i.MaterialID, i.EndTime, i.IngredWeight, l.ActTotalOrderWt, l.OrderWt, l.FirstBatchTarWt,
         i.FirstBatchIngredWeight,
         i.FirstBatchIngredWeight / nullif(l.FirstBatchTarWt, 0) * 100 AS TarPercbyFirst,
         i.IngredWeight / nullif(l.ActTotalOrderWt, 0) * 100 AS ActPerc
  FROM p2_ing i JOIN p2_lot l USING (LOT_NUM)
),
p2_acc AS (
  SELECT *, ActPerc - TarPercbyFirst AS OrderDiff_inPerc FROM p2_acc0
)
