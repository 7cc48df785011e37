-- uses: _p2_rules _p2_clean _lot_profile
SELECT CAST(date_trunc('month', latest) AS DATE) AS month, count(*) AS lots,
       count(*) FILTER (WHERE missing) AS missing, count(*) FILTER (WHERE value_error) AS value_error,
       count(*) FILTER (WHERE zero_material) AS zero_material, count(*) FILTER (WHERE one_batch) AS one_batch,
       count(*) FILTER (WHERE missing OR value_error OR zero_material OR one_batch) AS faulty,
       count(*) FILTER (WHERE missing OR value_error OR zero_material OR one_batch)::DOUBLE / count(*) AS faulty_rate
FROM lot_profile WHERE latest IS NOT NULL GROUP BY 1
