-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Size, Site, LOT_NUM, MaterialID, EndTime, OrderDiff_inPerc FROM comparison
