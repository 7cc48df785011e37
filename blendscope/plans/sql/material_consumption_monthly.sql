-- uses: _p1_clean _p2_rules _p2_clean _clean_all
SELECT Site, CAST(date_trunc('month', END_TIME) AS DATE) AS month, MaterialID, count(*) AS additions,
       sum(ACTUAL) AS pounds, sum(TARGET) AS target_pounds
FROM clean_all GROUP BY 1, 2, 3
