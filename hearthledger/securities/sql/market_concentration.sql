-- uses: market_capitalisation
SELECT market_id, b_date, count(*) AS stocks, sum(market_cap) AS market_cap,
    max(weight) AS largest_weight, 1 / sum(weight * weight) AS effective_stocks
FROM market_capitalisation
WHERE weight IS NOT NULL
GROUP BY ALL
