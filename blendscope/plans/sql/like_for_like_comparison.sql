-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _clean_all
WITH lots AS (
  SELECT Site, LOT_NUM, avg(abs(OrderDiff_inPerc)) AS mean_abs, round(any_value(ActTotalOrderWt), 2) AS weight
  FROM (SELECT 'P1' AS Site, * FROM p1_acc UNION ALL SELECT 'P2', * FROM p2_acc)
  WHERE OrderDiff_inPerc IS NOT NULL GROUP BY Site, LOT_NUM
),
recipes AS (
  SELECT Site, LOT_NUM, string_agg(DISTINCT MaterialID, '-' ORDER BY MaterialID) AS recipe FROM clean_all WHERE BATCH_NUM = 1 GROUP BY Site, LOT_NUM
),
sized AS (SELECT * FROM lots JOIN recipes USING (Site, LOT_NUM)),
ranked AS (
  SELECT a.LOT_NUM, a.recipe, a.weight, a.mean_abs, b.LOT_NUM AS p1_lot, b.weight AS p1_weight, b.mean_abs AS p1_mean_abs,
         row_number() OVER (PARTITION BY a.LOT_NUM ORDER BY round(abs(a.weight - b.weight), 2), b.LOT_NUM) AS place
  FROM sized a LEFT JOIN sized b ON b.Site = 'P1' AND b.recipe = a.recipe
  WHERE a.Site = 'P2'
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
