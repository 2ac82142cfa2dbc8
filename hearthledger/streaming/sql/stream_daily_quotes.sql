-- uses: first_listed_prices
SELECT max(stock_id) AS stock_id, b_date, price
FROM first_listed_prices JOIN stock ON code = 'BAA' || ticker
WHERE b_date > DATE '2007-01-01'
GROUP BY code, b_date, price
