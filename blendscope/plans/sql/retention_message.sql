-- uses: _p1_clean _p2_rules _p2_clean _retention
SELECT Site, Site || ' data reduced to  ' ||
       regexp_replace(CASE WHEN strpos(printf('%.15g', percent_kept), '.') > 0
                           THEN regexp_replace(printf('%.15g', percent_kept), '0+$', '')
                           ELSE printf('%.15g', percent_kept) END, '\.$', '') || ' %' AS message
FROM retention_pct
