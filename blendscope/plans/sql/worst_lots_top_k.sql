-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
WITH per_lot AS (
  SELECT Site, LOT_NUM, max(abs(OrderDiff_inPerc)) AS max_abs_dev,
         arg_min(MaterialID, (-abs(OrderDiff_inPerc), MaterialID)) AS MaterialID
  FROM comparison GROUP BY Site, LOT_NUM
)
SELECT Site, CAST(rank AS INTEGER) AS rank, LOT_NUM, MaterialID, max_abs_dev FROM (
  SELECT *, row_number() OVER (PARTITION BY Site ORDER BY max_abs_dev DESC, LOT_NUM) AS rank FROM per_lot
) WHERE rank <= 10
