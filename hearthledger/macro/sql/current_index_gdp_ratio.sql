-- uses: market_valuation
SELECT DISTINCT ON (market_id) market_id, day, if(day IS NULL, 0, v.px_gdp) AS px_gdp
FROM (SELECT DISTINCT market_id FROM macro_series) LEFT JOIN market_valuation v USING (market_id)
ORDER BY day DESC
