-- uses: extract_fx_rates
SELECT b_date, currency, price
FROM extract_fx_rates
WHERE b_date >= DATE '2007-01-01' AND b_date < DATE '2016-06-15'
