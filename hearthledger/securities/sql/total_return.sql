-- uses: quote_returns
SELECT stock_id, b_date, price, latest_price, dividends_total_netto_czk, change_percent,
    change_percent_pa
FROM quote_returns
