-- The four prices from the first usable document of every day.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) AS document,
        [try_cast(rate::VARCHAR AS DOUBLE)
            FOR rate IN json_extract(document, ['/rates/EUR', '/rates/USD', '/rates/GBP'])] AS rates
    FROM feed_docs WHERE feed = 'fx_rates'
), chosen AS (
    SELECT b_date, first(rates ORDER BY fetched_at, fetch_id) || [1] AS rates,
        first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM parsed
    WHERE (document ->> 'base') = 'CZK' AND len([rate FOR rate IN rates IF rate > 0.000001]) = 3
    GROUP BY ALL
)
SELECT b_date, unnest(['EUR', 'USD', 'GBP', 'CZK']) AS currency,
    round(10000000000000000 // (unnest(rates) * 1e13)::HUGEINT * 0.001, 2)::DECIMAL(10,2) AS price,
    fetch_id
FROM chosen
