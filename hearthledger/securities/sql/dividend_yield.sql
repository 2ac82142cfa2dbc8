-- uses: quote_returns
SELECT stock_id, b_date, price, year_dividends, dy FROM quote_returns
