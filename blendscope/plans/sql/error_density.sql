-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH x AS (SELECT Site, OrderDiff_inPerc AS v FROM comparison),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM x),
sites AS (SELECT Site, count(*) AS n FROM x GROUP BY Site HAVING count(*) >= 2),
grid AS (
  SELECT i + 1 AS point, CASE WHEN i = 511 THEN hi ELSE lo + i * ((hi - lo) / 511) END AS gx
  FROM b, range(512) r(i)
),
dens AS (
  SELECT s.Site, g.point, g.gx,
         sum(exp(-0.5 * power((g.gx - x.v) / 0.03, 2))) / (s.n * 0.03 * sqrt(2 * pi())) AS density
  FROM sites s JOIN x ON x.Site = s.Site, grid g
  GROUP BY s.Site, g.point, g.gx, s.n
)
SELECT Site, CAST(point AS INTEGER) AS point, gx AS x, density, density / max(density) OVER (PARTITION BY Site) AS scaled,
       gx BETWEEN -0.4 AND 0.4 AS in_view
FROM dens
