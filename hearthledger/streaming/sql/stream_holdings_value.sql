-- uses: current_quotes
SELECT household_id, stock_id, sum(t.quantity)::BIGINT AS quantity, b_date, price,
    round(sum(t.quantity * price))::BIGINT AS value
FROM st_trades t JOIN current_quotes USING (stock_id)
WHERE sell_date IS NULL
GROUP BY ALL
