-- uses: return_correlation
SELECT * FROM return_correlation WHERE correlation >= 0.5
