-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Site, LOT_NUM, count(*) AS materials, round(sum(ActPerc), 6) AS act_sum, round(sum(TarPercbyFirst), 6) AS tar_sum,
       round(sum(OrderDiff_inPerc), 6) AS diff_sum, count(*) FILTER (WHERE OrderDiff_inPerc IS NULL) AS undefined
FROM acc_all GROUP BY Site, LOT_NUM
