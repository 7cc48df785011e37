-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Site, CAST(date_trunc('month', EndTime) AS DATE) AS month, count(*) AS n, avg(abs(OrderDiff_inPerc)) AS mean_abs,
       max(abs(OrderDiff_inPerc)) AS max_abs
FROM comparison GROUP BY 1, 2
