-- uses: _p1_clean _p2_rules _p2_clean _retention
SELECT * FROM retention_pct
