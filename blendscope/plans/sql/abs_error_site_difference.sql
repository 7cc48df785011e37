-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH s AS (
  SELECT count(*) FILTER (WHERE Site = 'P1') AS n1, count(*) FILTER (WHERE Site = 'P2') AS n2,
         avg(abs(OrderDiff_inPerc)) FILTER (WHERE Site = 'P1') AS m1, avg(abs(OrderDiff_inPerc)) FILTER (WHERE Site = 'P2') AS m2,
         var_samp(abs(OrderDiff_inPerc)) FILTER (WHERE Site = 'P1') AS v1, var_samp(abs(OrderDiff_inPerc)) FILTER (WHERE Site = 'P2') AS v2
  FROM comparison
)
SELECT n1, n2, m1, m2, m1 - m2 AS diff,
       CASE WHEN n1 >= 2 AND n2 >= 2 AND NOT (v1 = 0 AND v2 = 0) THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t,
       CASE WHEN n1 >= 2 AND n2 >= 2 AND NOT (v1 = 0 AND v2 = 0)
            THEN power(v1 / n1 + v2 / n2, 2) / (power(v1 / n1, 2) / (n1 - 1) + power(v2 / n2, 2) / (n2 - 1)) END AS df
FROM s
