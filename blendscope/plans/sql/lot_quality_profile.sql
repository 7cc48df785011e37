-- uses: _p2_rules _p2_clean _lot_profile
SELECT LOT_NUM, n_diffningreds, max_batch, missing, value_error, zero_material, one_batch, EndTime, has_order, kept
FROM lot_profile
