-- uses: _p1_clean _p2_rules _canonical
WITH additions AS (SELECT * FROM firsts WHERE BATCH_NUM >= 1),
expected AS (
  SELECT m.Site, m.LOT_NUM, m.MaterialID, m.target, unnest(generate_series(1, l.last_batch)) AS b
  FROM (SELECT Site, LOT_NUM, MaterialID, first(TARGET ORDER BY BATCH_NUM) AS target FROM additions WHERE MaterialID <> 0 GROUP BY ALL) m
  JOIN (SELECT Site, LOT_NUM, max(BATCH_NUM) AS last_batch FROM additions GROUP BY ALL) l USING (Site, LOT_NUM)
),
lacking AS (
  SELECT *, b - row_number() OVER (PARTITION BY Site, LOT_NUM, MaterialID ORDER BY b) AS island
  FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM additions a WHERE a.Site = e.Site AND a.LOT_NUM = e.LOT_NUM AND a.MaterialID = e.MaterialID AND a.BATCH_NUM = e.b)
),
runs AS (
  SELECT Site, LOT_NUM, MaterialID, min(b)::INT AS from_batch, max(b)::INT AS to_batch, any_value(target) AS target
  FROM lacking GROUP BY Site, LOT_NUM, MaterialID, island
)
SELECT r.*, (
  SELECT round(sum(a.ACTUAL::DECIMAL(38,6) - a.TARGET::DECIMAL(38,6))::DOUBLE, 6) FROM additions a
  WHERE a.Site = r.Site AND a.LOT_NUM = r.LOT_NUM AND a.BATCH_NUM BETWEEN r.from_batch AND r.to_batch
) AS excess
FROM runs r
