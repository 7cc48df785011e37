-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Site, LOT_NUM, max(ActTotalOrderWt) AS ActTotalOrderWt, max(OrderWt) AS OrderWt,
       max(ActTotalOrderWt) / nullif(max(OrderWt), 0) * 100 AS fill_pct
FROM acc_all GROUP BY Site, LOT_NUM
