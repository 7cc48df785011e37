-- uses: _p1_clean _p2_rules _canonical
WITH logged AS (
  SELECT 'P1' AS Site, Lot AS LOT_NUM, Batch AS b, mat AS m, TargetWeight AS TARGET, AddWeight AS ACTUAL FROM p1_parts
  UNION ALL
  SELECT 'P2', LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL FROM p2_additions
),
broken AS (
  SELECT Site, LOT_NUM, 'Missing' AS rule FROM (
    SELECT Site, LOT_NUM, b, count(DISTINCT m) + max((m IS NULL)::INT) AS n FROM logged GROUP BY ALL
  ) GROUP BY Site, LOT_NUM HAVING count(DISTINCT n) > 1
  UNION
  SELECT Site, LOT_NUM, 'Value Error' FROM logged GROUP BY Site, LOT_NUM, m
  HAVING (count(TARGET) = count(*) AND max(TARGET) - min(TARGET) > 1000) OR (count(ACTUAL) = count(*) AND max(ACTUAL) - min(ACTUAL) > 1000)
  UNION
  SELECT DISTINCT Site, LOT_NUM, 'Zero Material' FROM logged WHERE m = 0
  UNION
  SELECT Site, LOT_NUM, 'One Batch' FROM logged GROUP BY Site, LOT_NUM HAVING count(b) = count(*) AND max(b) = 1
),
cases AS (
  SELECT s.Site, c.scenario, c.rules FROM (VALUES ('P1'), ('P2')) s(Site), (
    SELECT 'all' AS scenario, ['Missing', 'Value Error', 'Zero Material', 'One Batch'] AS rules
    UNION ALL SELECT 'none', []
    UNION ALL SELECT 'without ' || r, list_filter(['Missing', 'Value Error', 'Zero Material', 'One Batch'], lambda x: x <> r)
    FROM (SELECT unnest(['Missing', 'Value Error', 'Zero Material', 'One Batch']) AS r)
  ) c
  UNION ALL SELECT 'P1', 'own', ['Missing']
  UNION ALL SELECT 'P2', 'own', ['Missing', 'Value Error', 'Zero Material', 'One Batch']
),
kept AS (
  SELECT 'P1' AS Site, p.Lot AS LOT_NUM, p.Batch AS b, p.mat AS m, p.TargetWeight AS TARGET, p.AddWeight AS ACTUAL
  FROM p1_first p
  WHERE p.end_time > TIMESTAMP '2018-01-01 00:00:00' AND COLUMNS(p.*) IS NOT NULL
  UNION ALL
  SELECT 'P2', LOT_NUM, BATCH_NUM, MaterialID, TARGET, ACTUAL FROM (
    SELECT *, row_number() OVER (PARTITION BY LOT_NUM, MaterialID, BATCH_NUM ORDER BY ADD_ID, opos) AS first_row FROM p2_joined
  ) j
  WHERE first_row = 1 AND END_TIME > TIMESTAMP '2019-01-01 00:00:00' AND BATCH_NUM IS NOT NULL AND MaterialID IS NOT NULL
    AND TARGET IS NOT NULL AND ACTUAL IS NOT NULL AND TRGT_WGHT IS NOT NULL
),
deviations AS (
  SELECT i.Site, i.LOT_NUM, abs(pounds / nullif(total, 0) * 100 - recipe / nullif(first_total, 0) * 100) AS d
  FROM (
    SELECT Site, LOT_NUM, m, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS pounds,
           CASE WHEN Site = 'P1' THEN arg_min(TARGET, b) ELSE max(CASE WHEN b = 1 THEN TARGET END) END AS recipe
    FROM kept GROUP BY Site, LOT_NUM, m
  ) i
  JOIN (
    SELECT Site, LOT_NUM, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS total, sum(CASE WHEN b = 1 THEN TARGET::DECIMAL(38,6) END)::DOUBLE AS first_total
    FROM kept GROUP BY Site, LOT_NUM
  ) l USING (Site, LOT_NUM)
)
SELECT c.Site, c.scenario, count(DISTINCT d.LOT_NUM) AS lots, count(d.d) AS n, avg(d.d) AS mean_abs
FROM cases c
LEFT JOIN deviations d ON d.Site = c.Site AND d.d IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM broken b WHERE b.Site = c.Site AND b.LOT_NUM = d.LOT_NUM AND list_contains(c.rules, b.rule))
GROUP BY c.Site, c.scenario
