-- uses: _p1_clean _p2_rules _p2_clean _clean_all
SELECT Site, LOT_NUM, BATCH_NUM, min(END_TIME) AS first_end, max(END_TIME) AS last_end,
       CAST(floor(epoch(max(END_TIME)) - epoch(min(END_TIME))) AS BIGINT) AS seconds, count(*) AS additions, sum(ACTUAL) AS pounds
FROM clean_all GROUP BY 1, 2, 3
