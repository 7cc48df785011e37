-- uses: _p2_rules _p2_clean _acc_p2
SELECT CAST(row_number() OVER (ORDER BY LOT_NUM, MaterialID) AS INTEGER) AS position, *
FROM p2_acc ORDER BY LOT_NUM, MaterialID LIMIT 6
