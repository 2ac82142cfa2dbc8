-- uses: align_series
FROM align_series
