-- uses: _p2_rules _p2_clean
-- The newer plant's kept additions.
SELECT * FROM p2_clean
