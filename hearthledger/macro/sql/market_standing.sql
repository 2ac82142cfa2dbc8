-- uses: market_valuation
WITH known AS (FROM market_valuation WHERE px_gdp IS NOT NULL)
SELECT market_id, c.day, c.px_gdp, min(k.px_gdp) AS lowest, max(k.px_gdp) AS highest,
    count(*) AS days,
    round(count(*) FILTER (k.px_gdp < c.px_gdp) * 10000000 // count(*) * 0.00001, 4)::DECIMAL(8,4)
        AS percent_below
FROM (SELECT DISTINCT ON (market_id) * FROM known ORDER BY day DESC) c
JOIN known k USING (market_id)
GROUP BY ALL
