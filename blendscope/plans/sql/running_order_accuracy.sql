-- uses: _p1_clean _p2_rules _p2_clean _clean_all
SELECT Site, LOT_NUM, b AS BATCH_NUM, MaterialID, IngredWeight, ActTotalOrderWt,
       round(IngredWeight / nullif(ActTotalOrderWt, 0) * 100 - recipe / nullif(first_total, 0) * 100, 6) AS OrderDiff_inPerc
FROM (
  SELECT g.Site, g.LOT_NUM, g.b, c.MaterialID, sum(c.ACTUAL::DECIMAL(38,6))::DOUBLE AS IngredWeight,
         CASE WHEN g.Site = 'P1' THEN arg_min(c.TARGET, c.BATCH_NUM) ELSE max(CASE WHEN c.BATCH_NUM = 1 THEN c.TARGET END) END AS recipe,
         any_value(t.total) AS ActTotalOrderWt, any_value(t.first_total) AS first_total
  FROM (SELECT DISTINCT Site, LOT_NUM, BATCH_NUM AS b FROM clean_all) g
  JOIN clean_all c ON c.Site = g.Site AND c.LOT_NUM = g.LOT_NUM AND c.BATCH_NUM <= g.b
  JOIN (
    SELECT d.Site, d.LOT_NUM, d.b, sum(e.ACTUAL::DECIMAL(38,6))::DOUBLE AS total,
           sum(CASE WHEN e.BATCH_NUM = 1 THEN e.TARGET::DECIMAL(38,6) END)::DOUBLE AS first_total
    FROM (SELECT DISTINCT Site, LOT_NUM, BATCH_NUM AS b FROM clean_all) d
    JOIN clean_all e ON e.Site = d.Site AND e.LOT_NUM = d.LOT_NUM AND e.BATCH_NUM <= d.b
    GROUP BY d.Site, d.LOT_NUM, d.b
  ) t ON t.Site = g.Site AND t.LOT_NUM = g.LOT_NUM AND t.b = g.b
  GROUP BY g.Site, g.LOT_NUM, g.b, c.MaterialID
)
