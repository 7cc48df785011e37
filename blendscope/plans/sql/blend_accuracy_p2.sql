-- uses: _p2_rules _p2_clean _acc_p2
SELECT * FROM p2_acc
