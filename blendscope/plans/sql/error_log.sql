-- uses: _p2_rules _error_log
SELECT * FROM err_log
