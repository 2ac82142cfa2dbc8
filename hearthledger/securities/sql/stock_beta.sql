-- uses: closes
WITH observations AS (
    SELECT stock_id, s.market_id, ln((close * 100) / lag(close * 100) OVER days) AS y,
        ln((obs_value * 100) / lag(obs_value * 100) OVER days) AS x
    FROM closes JOIN stock s USING (stock_id)
    JOIN macro_series m ON m.market_id = s.market_id AND obs_day = b_date
    WHERE series = 'px' AND obs_value > 0
    WINDOW days AS (PARTITION BY stock_id ORDER BY b_date)
)
SELECT stock_id, market_id, count(x) AS observations,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM observations
GROUP BY stock_id, market_id
HAVING count(x) >= 60
