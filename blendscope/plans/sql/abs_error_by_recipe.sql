-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison _clean_all
WITH recipes AS (
  SELECT Site, LOT_NUM, string_agg(CAST(MaterialID AS VARCHAR), '-' ORDER BY MaterialID) AS recipe
  FROM (SELECT DISTINCT Site, LOT_NUM, MaterialID FROM clean_all WHERE BATCH_NUM = 1) GROUP BY 1, 2
)
SELECT c.Site, r.recipe, count(DISTINCT c.LOT_NUM) AS lots, count(*) AS n, avg(abs(OrderDiff_inPerc)) AS mean_abs,
       max(abs(OrderDiff_inPerc)) AS max_abs
FROM comparison c JOIN recipes r USING (Site, LOT_NUM) GROUP BY 1, 2
