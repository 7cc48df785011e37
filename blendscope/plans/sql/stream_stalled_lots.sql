-- uses: _p1_clean _p2_rules
WITH logged AS (
  SELECT 'P1' AS Site, RecordID AS id, Lot AS LOT_NUM, Batch AS b, mat AS m, AddWeight AS w, OrderWeight AS o, end_time AS t,
         end_time > TIMESTAMP '2018-01-01 00:00:00' AS timely FROM p1_parts
  UNION ALL
  SELECT 'P2', ADD_ID, LOT_NUM, BATCH_NUM, MaterialID, ACTUAL, TRGT_WGHT, END_TIME, END_TIME > TIMESTAMP '2019-01-01 00:00:00' FROM p2_joined
),
additions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Site, LOT_NUM, b, m ORDER BY id) AS rn FROM logged WHERE timely) WHERE rn = 1
),
times AS (
  SELECT Site, LOT_NUM, t, coalesce(lead(t) OVER lot, max(t) OVER (PARTITION BY Site)) AS until, lead(t) OVER lot AS resumed_at,
         round((sum(w) OVER lot)::DOUBLE, 2) AS pounds
  FROM (SELECT Site, LOT_NUM, t, sum(coalesce(w, 0)::DECIMAL(38,6)) AS w FROM additions GROUP BY ALL)
  WINDOW lot AS (PARTITION BY Site, LOT_NUM ORDER BY t)
)
SELECT Site, LOT_NUM, t AS silent_from, resumed_at, pounds, ordered
FROM times JOIN (SELECT Site, LOT_NUM, max(o) AS ordered FROM logged GROUP BY Site, LOT_NUM) USING (Site, LOT_NUM)
WHERE until > t + INTERVAL 60 MINUTE AND pounds < ordered * 0.95
