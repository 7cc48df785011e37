-- uses: _p1_clean _p2_rules _p2_clean _clean_all
-- Kept lots of each plant with no kept row of batch 1.
SELECT Site, LOT_NUM, min(BATCH_NUM) AS first_batch, count(*) AS rows
FROM clean_all
GROUP BY Site, LOT_NUM
HAVING count(*) FILTER (WHERE BATCH_NUM = 1) = 0
