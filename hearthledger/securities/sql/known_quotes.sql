-- uses: market_capitalisation published_results adjust_splits
-- Each stock's day with the figures known on it, its adjusted price in cents, and its score.
WITH days AS (
    SELECT c.stock_id, c.b_date, ticker, c.price, c.shares, report_currency, exchange_rate,
        report_date, assets, equity, profit_last_4q, revenue_last_4q, market_id,
        (a.price * 100)::HUGEINT AS cents, (market_cap * 1000)::HUGEINT AS capitalisation, (
            SELECT sum(dividend_netto_czk) FROM st_dividends d
            WHERE d.stock_id = c.stock_id AND record_day BETWEEN c.b_date - 364 AND c.b_date
        ) AS paid
    FROM market_capitalisation c
    JOIN (SELECT DISTINCT * FROM adjust_splits) a
        ON a.stock_id = c.stock_id AND a.b_date = c.b_date AND raw_price = c.price
    LEFT JOIN published_results r ON r.stock_id = c.stock_id AND known_from <= c.b_date
        AND c.b_date < coalesce(superseded_on, DATE 'infinity')
)
SELECT * EXCLUDE (capitalisation, paid),
    try_cast(round(profit_last_4q::HUGEINT * exchange_rate) AS BIGINT) AS profit_last_4q_czk,
    try_cast(round(revenue_last_4q::HUGEINT * exchange_rate) AS BIGINT) AS revenue_last_4q_czk,
    try_cast(round(assets::HUGEINT * exchange_rate) AS BIGINT) AS assets_czk,
    try_cast(round(equity::HUGEINT * exchange_rate) AS BIGINT) AS equity_czk,
    try_cast(assets_czk::HUGEINT - equity_czk AS BIGINT) AS debt_czk,
    try_cast(round(debt_czk::HUGEINT * 1000 // nullif(equity_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS debt_percent,
    try_cast(round(profit_last_4q::HUGEINT * 100000 // nullif(equity, 0) * 0.00001, 4)
        AS DECIMAL(18,4)) AS roe,
    try_cast(round(profit_last_4q::HUGEINT * 100000 // nullif(revenue_last_4q, 0) * 0.00001, 4)
        AS DECIMAL(18,4)) AS npm,
    try_cast(round(capitalisation // nullif(profit_last_4q_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS pe,
    try_cast(round(capitalisation // nullif(equity_czk, 0) * 0.001, 2) AS DECIMAL(18,2)) AS pb,
    try_cast(round(capitalisation // nullif(revenue_last_4q_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS ps,
    round((paid * 10000000)::HUGEINT // nullif(cents, 0) * 0.00001, 4)::DECIMAL(18,4) AS dy,
    (dy * 10000) / nullif((pe * 100)::HUGEINT * (pb * 100)::HUGEINT, 0) AS value,
    ln(if(value > 0, value, NULL)) AS score
FROM days
