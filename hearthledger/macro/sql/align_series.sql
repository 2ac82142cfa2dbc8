SELECT market_id, obs_day AS day, p.obs_value::DECIMAL(12,2) AS px_value,
    round(g.obs_value * 0.001, 4)::DECIMAL(18,4) AS gdp_value
FROM (FROM macro_series WHERE series = 'px') p
FULL JOIN (FROM macro_series WHERE series = 'gdp') g USING (market_id, obs_day)
