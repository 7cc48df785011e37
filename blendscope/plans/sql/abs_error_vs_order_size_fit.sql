-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH p AS (SELECT Site, abs(OrderDiff_inPerc) AS y, ln(ActTotalOrderWt) AS x FROM comparison WHERE ActTotalOrderWt > 0),
g AS (
  SELECT Site, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         min(x) < max(x) AS fits, min(y) < max(y) AS varies, regr_r2(y, x) AS r2
  FROM p GROUP BY 1
)
SELECT Site, n, CASE WHEN fits THEN slope END AS slope, CASE WHEN fits THEN intercept END AS intercept,
       CASE WHEN fits AND varies THEN r2 END AS r2
FROM g
