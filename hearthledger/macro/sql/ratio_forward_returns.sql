-- uses: market_valuation
WITH returns AS (
    SELECT v.market_id, (floor(px_gdp / 10) * 10)::BIGINT AS band,
        obs_value / px_value - 1 AS change
    FROM market_valuation v
    ASOF JOIN (FROM macro_series WHERE series = 'px' AND obs_value > 0) later
        ON later.market_id = v.market_id AND day + 365 <= obs_day
    WHERE px_value > 0 AND px_gdp IS NOT NULL AND obs_day <= day + 372
)
SELECT market_id, band, count(*) AS days, avg(change) AS mean_return, min(change) AS worst_return,
    max(change) AS best_return
FROM returns
GROUP BY ALL
