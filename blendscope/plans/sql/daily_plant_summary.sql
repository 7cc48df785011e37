-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison _clean_all
WITH prod AS (
  SELECT Site, CAST(END_TIME AS DATE) AS day, count(DISTINCT LOT_NUM) AS lots, count(*) AS additions, sum(ACTUAL) AS pounds
  FROM clean_all GROUP BY 1, 2
),
dev AS (
  SELECT Site, CAST(EndTime AS DATE) AS day, count(*) AS dev_rows, avg(abs(OrderDiff_inPerc)) AS mean_abs_dev
  FROM comparison GROUP BY 1, 2
)
SELECT p.Site, p.day, p.lots, p.additions, p.pounds, coalesce(d.dev_rows, 0) AS dev_rows, d.mean_abs_dev
FROM prod p LEFT JOIN dev d USING (Site, day)
