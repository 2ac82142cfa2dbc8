WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) AS document, [
        try_cast(rate::VARCHAR AS DOUBLE)
        FOR rate IN json_extract(document, ['/rates/CZK', '/rates/USD', '/rates/GBP', '/rates/CHF'])
    ] AS rates
    FROM feed_docs
    WHERE feed = 'fx_rates' AND b_date < DATE '2016-06-15'
        AND b_date > (SELECT coalesce(max(b_date), DATE '2006-12-31') FROM exchange_rate)
), chosen AS (
    SELECT b_date, first(rates ORDER BY fetched_at, fetch_id) || [1] AS rates
    FROM parsed
    WHERE (document ->> 'base') = 'EUR' AND len([rate FOR rate IN rates IF rate > 0.000001]) = 4
    GROUP BY ALL
), quotients AS (
    SELECT b_date, unnest(['CZK', 'USD', 'GBP', 'CHF', 'EUR']) AS currency,
        100000000000000000000 // (unnest(rates) * 1e13)::HUGEINT AS units, 'loaded' AS origin
    FROM chosen
    UNION ALL
    SELECT b_date, r.currency, (r.price * 100)::HUGEINT * 10000000 // (e.price * 100)::HUGEINT,
        'restated'
    FROM exchange_rate r JOIN exchange_rate e USING (b_date)
    WHERE e.currency = 'EUR' AND e.price > 0 AND r.currency IN ('EUR', 'CZK', 'USD', 'GBP', 'CHF')
)
SELECT b_date, currency, round(units::BIGINT * 0.0000001, 2)::DECIMAL(18,2) AS price,
    round(units::BIGINT * 0.0000001, 6)::DECIMAL(18,6) AS fine_price, origin
FROM quotients
