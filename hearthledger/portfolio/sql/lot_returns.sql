-- uses: current_quotes
WITH lots AS (
    SELECT household_id, stock_id, buy_date, sell_date, quantity,
        (quantity * buy_price + buy_charge)::DECIMAL(28,2) AS cost,
        if(
            sell_date IS NULL, quantity * price, quantity * sell_price - coalesce(sell_charge, 0)
        )::DECIMAL(28,2) AS proceeds,
        (quantity * coalesce((
            SELECT sum(dividend_netto_czk) FROM st_dividends d
            WHERE d.stock_id = t.stock_id AND record_day BETWEEN buy_date AND DATE '2016-06-15'
                AND (sell_date IS NULL OR record_day < sell_date)
        ), 0))::DECIMAL(28,2) AS dividends
    FROM st_trades t LEFT JOIN current_quotes USING (stock_id)
)
SELECT *, (proceeds + dividends - cost)::DECIMAL(28,2) AS gain,
    round((gain * 10000000)::HUGEINT // nullif(cost * 100, 0)::HUGEINT * 0.00001, 4)::DECIMAL(18,4)
        AS gain_ratio
FROM lots
