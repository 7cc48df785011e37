-- uses: _p1_clean
-- The older plant's kept additions.
SELECT * FROM p1_clean
