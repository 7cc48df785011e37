-- uses: _p2_rules
WITH faulty AS (
  SELECT LOT_NUM FROM (SELECT LOT_NUM FROM p2_missing UNION SELECT LOT_NUM FROM p2_value_errors UNION SELECT LOT_NUM FROM p2_zero)
  WHERE LOT_NUM NOT IN (SELECT LOT_NUM FROM p2_one_batch)
),
additions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LOT_NUM, BATCH_NUM, MaterialID ORDER BY ADD_ID) AS rn
    FROM p2_additions WHERE BATCH_NUM IS NOT NULL AND LOT_NUM IN (SELECT LOT_NUM FROM faulty)
  ) WHERE rn = 1
),
codes AS (SELECT LOT_NUM, count(DISTINCT MaterialID) AS n FROM additions WHERE MaterialID <> 0 GROUP BY LOT_NUM),
batches AS (
  SELECT a.LOT_NUM, a.BATCH_NUM, count(DISTINCT nullif(MaterialID, 0)) = any_value(coalesce(c.n, 0))
         AND bool_and(coalesce(MaterialID <> 0 AND END_TIME > TIMESTAMP '2019-01-01 00:00:00' AND abs(ACTUAL - TARGET) <= 1000, false)) AS sound
  FROM additions a LEFT JOIN codes c USING (LOT_NUM) GROUP BY a.LOT_NUM, a.BATCH_NUM
),
counts AS (
  SELECT LOT_NUM, count_if(sound)::BIGINT AS sound_batches, count_if(NOT sound)::BIGINT AS dropped_batches,
         min(CASE WHEN sound THEN BATCH_NUM END) AS first_batch
  FROM batches GROUP BY LOT_NUM
),
sound AS (
  SELECT a.*, first_batch, sound_batches, dropped_batches FROM additions a
  JOIN batches b ON b.LOT_NUM = a.LOT_NUM AND b.BATCH_NUM = a.BATCH_NUM AND b.sound JOIN counts c ON c.LOT_NUM = a.LOT_NUM
),
totals AS (
  SELECT LOT_NUM, sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS total, sum(CASE WHEN BATCH_NUM = first_batch THEN TARGET::DECIMAL(38,6) END)::DOUBLE AS recipe_total
  FROM sound GROUP BY LOT_NUM
)
SELECT s.LOT_NUM, s.MaterialID, any_value(sound_batches) AS sound_batches, any_value(dropped_batches) AS dropped_batches,
       sum(ACTUAL::DECIMAL(38,6))::DOUBLE AS IngredWeight, any_value(total) AS ActTotalOrderWt,
       round(sum(ACTUAL::DECIMAL(38,6))::DOUBLE / nullif(any_value(total), 0) * 100
             - max(CASE WHEN BATCH_NUM = first_batch THEN TARGET END) / nullif(any_value(recipe_total), 0) * 100, 6) AS OrderDiff_inPerc
FROM sound s JOIN totals t USING (LOT_NUM)
GROUP BY s.LOT_NUM, s.MaterialID
