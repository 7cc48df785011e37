-- uses: _p1_clean _acc_p1
SELECT * FROM p1_acc
