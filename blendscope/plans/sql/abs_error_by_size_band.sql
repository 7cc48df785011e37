-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT Site, Size, count(*) AS n, avg(abs(OrderDiff_inPerc)) AS mean_abs, stddev_samp(abs(OrderDiff_inPerc)) / sqrt(count(*)) AS se
FROM comparison GROUP BY Site, Size
