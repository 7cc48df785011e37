-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Site, LOT_NUM, MaterialID, EndTime, IngredWeight, ActTotalOrderWt, OrderWt, FirstBatchTarWt, FirstBatchIngredWeight, TarPercbyFirst, ActPerc, OrderDiff_inPerc, Size FROM comparison
