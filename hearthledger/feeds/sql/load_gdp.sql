-- uses: extract_gdp csv_rows
SELECT market_id, obs_day, obs_value
FROM extract_gdp q
WHERE fetch_id IN (SELECT fetch_id FROM csv_rows WHERE is_latest) AND obs_day > coalesce(
    (SELECT max(s.obs_day) FROM macro_series s WHERE series = 'gdp' AND s.market_id = q.market_id),
    DATE '2007-01-01'
)
