-- uses: _p1_clean
WITH logged AS (
  SELECT 'P1' AS Site, RecordID AS id, Lot AS LOT_NUM, Batch AS b, MaterialID AS code, AddWeight AS w, end_time AS t FROM p1_parts
  UNION ALL
  SELECT 'P2', ADD_ID, LOT_NUM, BATCH_NUM, MaterialID, ACTUAL, END_TIME FROM p2_additions
),
records AS (
  SELECT *, CASE WHEN code IN (112086, 112186) THEN 115102 WHEN code = 112210 THEN 112221
                 WHEN code IN (112283, 112292) THEN 112281 ELSE code END AS ingredient
  FROM (SELECT DISTINCT * FROM logged)
),
reweighed AS (
  SELECT Site, LOT_NUM, abs(arg_max(w, id) - arg_min(w, id)) AS changed
  FROM records WHERE b IS NOT NULL AND code IS NOT NULL AND w IS NOT NULL
  GROUP BY Site, LOT_NUM, b, code HAVING count(DISTINCT w) > 1
),
faulty AS (
  SELECT Site, LOT_NUM FROM logged GROUP BY Site, LOT_NUM, id HAVING count(*) > 1
  UNION
  SELECT Site, LOT_NUM FROM records WHERE b IS NOT NULL AND code IS NOT NULL GROUP BY Site, LOT_NUM, b, code, w HAVING count(*) > 1
  UNION
  SELECT Site, LOT_NUM FROM records WHERE b IS NOT NULL GROUP BY Site, LOT_NUM, b, ingredient HAVING count(DISTINCT code) > 1
),
lots AS (SELECT Site, LOT_NUM, max(t) AS t FROM logged GROUP BY Site, LOT_NUM HAVING max(t) IS NOT NULL)
SELECT l.Site, date_trunc('month', l.t)::DATE AS month, count(*) AS lots, count(r.n) AS reweighed_lots, count(f.LOT_NUM) AS fault_lots,
       coalesce(sum(r.n), 0)::BIGINT AS reweighs, coalesce(sum(r.changed), 0)::DOUBLE AS pounds_changed
FROM lots l
LEFT JOIN (SELECT Site, LOT_NUM, count(*) AS n, sum(changed) AS changed FROM reweighed GROUP BY Site, LOT_NUM) r USING (Site, LOT_NUM)
LEFT JOIN faulty f USING (Site, LOT_NUM)
GROUP BY ALL
