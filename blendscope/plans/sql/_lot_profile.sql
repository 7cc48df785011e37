-- One row per newer-plant lot with each rule's verdict.
lot_profile AS (
  SELECT l.LOT_NUM,
         (SELECT count(DISTINCT ningreds) FROM p2_batch_counts b WHERE b.LOT_NUM = l.LOT_NUM) AS n_diffningreds,
         t.max_batch,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_missing) AS missing,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_value_errors) AS value_error,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_zero) AS zero_material,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_one_batch) AS one_batch,
         t.EndTime,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_orders) AS has_order,
         l.LOT_NUM IN (SELECT LOT_NUM FROM p2_clean) AS kept,
         (SELECT max(END_TIME) FROM p2_additions a WHERE a.LOT_NUM = l.LOT_NUM) AS latest
  FROM (SELECT DISTINCT LOT_NUM FROM p2_additions) l JOIN p2_lot_times t USING (LOT_NUM)
)
