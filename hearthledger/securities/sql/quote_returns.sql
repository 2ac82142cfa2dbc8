-- uses: adjust_splits latest_price
-- Every adjusted quote with its return to date and its dividend yield.
WITH quotes AS (
    SELECT q.*, l.price AS latest_price, nullif(q.price * 100, 0)::HUGEINT AS cents,
        coalesce((
            SELECT round(sum(dividend_netto_czk)) FROM st_dividends d
            WHERE d.stock_id = q.stock_id AND record_day BETWEEN q.b_date AND DATE '2016-06-15'
        ), 0)::BIGINT AS dividends_total_netto_czk,
        (
            SELECT sum(dividend_netto_czk) FROM st_dividends d
            WHERE d.stock_id = q.stock_id AND year(record_day) = year(q.b_date)
        )::DECIMAL(18,2) AS year_dividends
    FROM adjust_splits q LEFT JOIN latest_price l USING (stock_id)
)
SELECT *,
    round(
        ((latest_price + dividends_total_netto_czk - price) * 100000)::HUGEINT // cents * 0.001, 2
    )::DECIMAL(18,2) AS change_percent,
    round(
        (change_percent * 1000)::HUGEINT // nullif(2017 - year(b_date), 0) * 0.001, 2
    )::DECIMAL(18,2) AS change_percent_pa,
    round((year_dividends * 10000000)::HUGEINT // cents * 0.00001, 4)::DECIMAL(18,4) AS dy
FROM quotes
