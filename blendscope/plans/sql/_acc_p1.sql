-- Ingredient accuracy of the p1 plant's kept records.
p1_ing AS (
  SELECT LOT_NUM, MaterialID, max(END_TIME) AS EndTime, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS IngredWeight,
         arg_min(TARGET, BATCH_NUM) AS FirstBatchIngredWeight
  FROM p1_clean GROUP BY LOT_NUM, MaterialID
),
p1_lot AS (
  SELECT LOT_NUM, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS ActTotalOrderWt, max(TRGT_WGHT) AS OrderWt,
         sum(CASE WHEN BATCH_NUM = 1 THEN TARGET::DECIMAL(38,6) END)::DOUBLE AS FirstBatchTarWt
  FROM p1_clean GROUP BY LOT_NUM
),
p1_acc0 AS (
  SELECT i.LOT_NUM, i.MaterialID, i.EndTime, i.IngredWeight, l.ActTotalOrderWt, l.OrderWt, l.FirstBatchTarWt,
         i.FirstBatchIngredWeight,
         i.FirstBatchIngredWeight / nullif(l.FirstBatchTarWt, 0) * 100 AS TarPercbyFirst,
         i.IngredWeight / nullif(l.ActTotalOrderWt, 0) * 100 AS ActPerc
  FROM p1_ing i JOIN p1_lot l USING (LOT_NUM)
),
p1_acc AS (
  SELECT *, ActPerc - TarPercbyFirst AS OrderDiff_inPerc FROM p1_acc0
)
