-- uses: latest_price
SELECT household_id, stock_id, ticker, sum(t.quantity)::BIGINT AS quantity,
    round(sum(t.quantity * price))::BIGINT AS value
FROM st_trades t JOIN stock USING (stock_id) JOIN latest_price USING (stock_id)
WHERE sell_date IS NULL AND b_date = (SELECT max(b_date) FROM st_price)
GROUP BY ALL
