-- uses: _p1_clean _p2_rules _p2_clean _clean_all
SELECT Site, MaterialID, count(*) AS additions, avg(ACTUAL - TARGET) AS mean_error, avg(abs(ACTUAL - TARGET)) AS mean_abs_error,
       avg(CASE WHEN TARGET > 0 THEN abs(ACTUAL - TARGET) / TARGET * 100 END) AS mean_abs_pct
FROM clean_all GROUP BY 1, 2
