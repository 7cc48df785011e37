-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT CAST(MaterialID AS VARCHAR) AS panel, Site, LOT_NUM, MaterialID, EndTime, OrderDiff_inPerc, IngredWeight,
       OrderDiff_inPerc BETWEEN -5 AND 5 AS in_view
FROM comparison
