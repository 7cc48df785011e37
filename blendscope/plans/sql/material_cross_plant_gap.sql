-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH by_mat AS (SELECT MaterialID, Site, count(*) AS n, avg(abs(OrderDiff_inPerc)) AS mean_abs FROM comparison GROUP BY 1, 2)
SELECT a.MaterialID, a.n AS n_p1, b.n AS n_p2, a.mean_abs AS mean_abs_p1, b.mean_abs AS mean_abs_p2,
       a.mean_abs - b.mean_abs AS gap, a.mean_abs / nullif(b.mean_abs, 0) AS ratio
FROM by_mat a JOIN by_mat b ON a.MaterialID = b.MaterialID AND a.Site = 'P1' AND b.Site = 'P2'
