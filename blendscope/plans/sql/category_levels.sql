-- uses: _p1_clean _acc_p1 _p2_rules _p2_clean _acc_p2 _comparison
SELECT 'Size' AS column_name, Size AS level, CAST(row_number() OVER (ORDER BY Size) AS INTEGER) AS level_index
FROM (SELECT DISTINCT Size FROM comparison WHERE Size IS NOT NULL)
UNION ALL
SELECT 'MaterialID', CAST(MaterialID AS VARCHAR), CAST(row_number() OVER (ORDER BY MaterialID) AS INTEGER)
FROM (SELECT DISTINCT MaterialID FROM comparison)
