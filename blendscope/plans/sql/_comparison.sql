-- Both plants' defined deviations with their size band.
acc_all AS (
  SELECT 'P1' AS Site, * FROM p1_acc UNION ALL SELECT 'P2' AS Site, * FROM p2_acc
),
comparison AS (
  SELECT *, CASE WHEN TarPercbyFirst <= 1 THEN 'Small'
                 WHEN TarPercbyFirst > 1 AND TarPercbyFirst < 3 THEN 'Med'
                 WHEN TarPercbyFirst >= 3 THEN 'Large' END AS Size
  FROM acc_all WHERE OrderDiff_inPerc IS NOT NULL
)
