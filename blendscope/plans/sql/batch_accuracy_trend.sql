-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison _clean_all
WITH batch_totals AS (
  SELECT Site, LOT_NUM, BATCH_NUM, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS batch_wt
  FROM clean_all GROUP BY Site, LOT_NUM, BATCH_NUM
),
batch_rows AS (
  SELECT c.Site, c.BATCH_NUM,
         c.ACTUAL / nullif(b.batch_wt, 0) * 100 - a.TarPercbyFirst AS d
  FROM clean_all c
  JOIN batch_totals b ON b.Site = c.Site AND b.LOT_NUM = c.LOT_NUM AND b.BATCH_NUM = c.BATCH_NUM
  JOIN acc_all a ON a.Site = c.Site AND a.LOT_NUM = c.LOT_NUM AND a.MaterialID = c.MaterialID
)
SELECT Site, BATCH_NUM, count(d) AS additions, avg(d) AS mean_dev, avg(abs(d)) AS mean_abs_dev,
       stddev_samp(abs(d)) / sqrt(count(d)) AS se_abs_dev
FROM batch_rows GROUP BY Site, BATCH_NUM
