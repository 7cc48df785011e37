-- uses: _p1_clean
WITH raw AS (
  SELECT 'P1' AS Site, mat AS MaterialID FROM p1_parts
  UNION ALL
  SELECT 'P2', a.MaterialID FROM p2_additions a LEFT JOIN p2_orders o ON a.LOT_NUM = o.LOT_NUM
),
c AS (SELECT Site, MaterialID, count(*) AS r FROM raw GROUP BY 1, 2),
t AS (SELECT Site, sum(r) AS total FROM c GROUP BY 1)
SELECT Site, MaterialID, r::DOUBLE / total * 100 AS share_est FROM c JOIN t USING (Site) WHERE r::DOUBLE / total * 100 >= 1
