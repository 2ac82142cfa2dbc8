-- uses: first_listed_prices
SELECT b_date AS day, code AS ticker, price
FROM first_listed_prices
WHERE b_date > DATE '2007-01-01' AND code IN (SELECT 'BAA' || ticker FROM stock)
