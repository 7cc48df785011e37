-- Rows in and kept per plant.
retention AS (
  SELECT 'P1' AS Site, (SELECT count(*) FROM p1_log) AS raw_rows, (SELECT count(*) FROM p1_clean) AS clean_rows
  UNION ALL
  SELECT 'P2', (SELECT count(*) FROM p2_joined), (SELECT count(*) FROM p2_clean)
),
retention_pct AS (
  SELECT Site, raw_rows, clean_rows, clean_rows::DOUBLE / nullif(raw_rows, 0) * 100 AS percent_kept FROM retention
)
