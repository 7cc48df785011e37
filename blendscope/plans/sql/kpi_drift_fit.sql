-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH p AS (
  SELECT Site, MaterialID, OrderDiff_inPerc AS y,
         (epoch_us(EndTime) - epoch_us(TIMESTAMP '2017-01-01 00:00:00')) / 86400e6 AS x
  FROM comparison
),
g AS (
  SELECT Site, MaterialID, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         min(x) < max(x) AS fits, min(y) < max(y) AS varies, regr_r2(y, x) AS r2
  FROM p GROUP BY 1, 2
)
SELECT Site, MaterialID, n, CASE WHEN fits THEN slope * 365 END AS slope_per_year,
       CASE WHEN fits THEN intercept END AS intercept, CASE WHEN fits AND varies THEN r2 END AS r2
FROM g
