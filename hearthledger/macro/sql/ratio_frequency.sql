-- uses: market_valuation
SELECT *, round(
    days * 10000000 // sum(days) OVER (PARTITION BY market_id) * 0.00001, 4
)::DECIMAL(8,4) AS frequency
FROM (SELECT market_id, px_gdp, count(*) AS days FROM market_valuation GROUP BY ALL)
