SELECT p.market_id, p.obs_day AS day, p.obs_value AS px_value, g.obs_value AS gdp_value,
    (100 * round(
        (px_value * 100)::HUGEINT * 1000000 // nullif(gdp_value * 100, 0)::HUGEINT * 0.001, 2
    ))::BIGINT AS px_gdp
FROM (FROM macro_series WHERE series = 'px') p
ASOF JOIN (FROM macro_series WHERE series = 'gdp' AND obs_value IS NOT NULL) g
    ON g.market_id = p.market_id AND p.obs_day >= g.obs_day
