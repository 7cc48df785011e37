-- uses: _p1_clean _p2_rules _p2_clean
WITH logged AS (
  SELECT 'P1' AS Site, RecordID AS id, Lot AS LOT_NUM, mat AS m, end_time AS t FROM p1_parts
  UNION ALL SELECT 'P2', ADD_ID, LOT_NUM, MaterialID, END_TIME FROM p2_additions
),
kept AS (
  SELECT 'P1' AS Site, RecordID AS id, LOT_NUM, MaterialID, END_TIME, ACTUAL, TARGET FROM p1_clean
  UNION ALL SELECT 'P2', ADD_ID, LOT_NUM, MaterialID, END_TIME, ACTUAL, TARGET FROM p2_clean
),
preceded AS (
  SELECT k.Site, k.MaterialID, any_value(k.ACTUAL::DECIMAL(38,6) - k.TARGET::DECIMAL(38,6)) AS e,
         first(l.m ORDER BY l.t DESC, l.id DESC) AS previous_material
  FROM kept k JOIN logged l ON l.Site = k.Site AND l.LOT_NUM = k.LOT_NUM AND l.t < k.END_TIME
  GROUP BY k.Site, k.id, k.MaterialID
)
SELECT Site, MaterialID, previous_material, n AS additions, total::DOUBLE / n AS mean_error,
       (sum(total) OVER w - total)::DOUBLE / nullif(sum(n) OVER w - n, 0) AS other_mean_error
FROM (
  SELECT Site, MaterialID, previous_material, count(*) AS n, sum(e) AS total FROM preceded
  WHERE previous_material IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY Site, MaterialID)
